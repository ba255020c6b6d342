SELECT project_name, table_name, statis_date, position,
       prop_key = 'partitionColumns' AS is_partition,
       regexp_extract(entry, '[^ ]*$') AS column_name,
       if(contains(entry, ' '), regexp_replace(entry, ' [^ ]*$', ''), NULL) AS column_type
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM (${column_lists})
)
