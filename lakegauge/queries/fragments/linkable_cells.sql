unnest([UNPACK({
    column_name: regexp_extract(alias(COLUMNS(*)), '(\w+)\W*$', 1),
    is_text: CASE typeof(COLUMNS(*))
        WHEN 'VARCHAR' THEN 1 WHEN 'INTEGER' THEN 0 WHEN 'BIGINT' THEN 0 END,
    cell: COLUMNS(*)::VARCHAR
})], recursive := true)
