SELECT project_name, table_name,
       max(number) FILTER (prop_key = 'numRows') AS num_rows,
       max(number) FILTER (prop_key = 'numFiles') AS num_files,
       max(number) FILTER (prop_key = 'totalSize') AS total_size,
       max(number) FILTER (prop_key = 'transient_lastDdlTime') AS last_ddl_time,
       max(prop_value) FILTER (prop_key = 'comment') AS table_comment,
       count(*) FILTER (prop_key = 'EXTERNAL' AND lower(prop_value) = 'true') > 0 AS is_external,
       count(DISTINCT prop_key) AS prop_cnt
FROM (
    SELECT *, if(regexp_full_match(prop_value, '[0-9]{1,18}'), try_cast(prop_value AS BIGINT), NULL)
        AS number
    FROM table_props
)
GROUP BY ALL
