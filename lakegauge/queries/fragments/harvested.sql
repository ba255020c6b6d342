WITH properties AS (
    SELECT project_name, table_name, statis_date, prop_key, max(prop_value) AS text,
           if(regexp_full_match(text, '[0-9]{1,18}'), try_cast(text AS BIGINT), NULL) AS number
    FROM (${block_lines})
    GROUP BY project_name, table_name, statis_date, prop_key
), widths AS (
    SELECT project_name, table_name, statis_date,
           max(len(entries)) FILTER (prop_key = 'columns')
               + coalesce(max(len(entries)) FILTER (prop_key = 'partitionColumns'), 0) AS cols_cnt
    FROM (${column_lists})
    GROUP BY ALL
)
SELECT project_name, table_name,
       max(text) FILTER (prop_key = 'owner') AS owner,
       max(text) FILTER (prop_key = 'partitioned') AS partitioned,
       max(cols_cnt)::INT AS cols_cnt,
       max(number) FILTER (prop_key = 'totalNumberFiles') AS toal_num_files,
       max(number) FILTER (prop_key = 'totalFileSize') AS total_fize_size,
       max(number) FILTER (prop_key = 'lastAccessTime') // 1000 AS last_access_time,
       max(number) FILTER (prop_key = 'lastUpdateTime') // 1000 AS last_update_time,
       CASE right(table_name, 2)
           WHEN '_d' THEN 10 WHEN '_w' THEN 20 WHEN '_m' THEN 30 WHEN '_q' THEN 50 ELSE 80
       END AS freq,
       statis_date
FROM properties LEFT JOIN widths USING (project_name, table_name, statis_date)
GROUP BY project_name, table_name, statis_date
