WITH lines AS (
    SELECT *,
           ['totalNumberFiles', 'totalFileSize', 'maxFileSize', 'minFileSize', 'lastAccessTime',
            'lastUpdateTime'] AS numeric_keys,
           ['tableName', 'owner', 'location', 'inputformat', 'outputformat', 'columns',
            'partitioned', 'partitionColumns'] || numeric_keys AS expected
    FROM (${block_lines})
), blocks AS (
    SELECT project_name, statis_date, first_line, table_name, expected, list(prop_key) AS found,
           count(*) FILTER (prop_key IS NULL OR NOT list_contains(expected, prop_key))
               AS stray_lines,
           count(*) FILTER (list_contains(numeric_keys, prop_key)
               AND NOT regexp_full_match(prop_value, '[0-9]{1,18}')) AS bad_numbers
    FROM lines
    GROUP BY ALL
)
SELECT project_name, statis_date, first_line, table_name,
       [key FOR key IN expected IF NOT list_contains(found, key)] AS missing_keys,
       len([key FOR key IN expected IF len([seen FOR seen IN found IF seen = key]) > 1])
           AS repeated_keys,
       stray_lines, bad_numbers
FROM blocks
WHERE list_sort(found) IS DISTINCT FROM list_sort(expected) OR bad_numbers > 0
