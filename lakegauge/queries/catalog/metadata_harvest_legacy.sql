WITH properties AS (
    SELECT project_name, table_name, statis_date, prop_key,
           max(if(len(parts) = 2, parts[2], '')) AS text,
           if(regexp_full_match(text, '[0-9]{1,18}'), try_cast(text AS BIGINT), NULL) AS number
    FROM (SELECT *, string_split(rtrim(result, ':'), ':') AS parts FROM (${block_lines}))
    GROUP BY project_name, table_name, statis_date, prop_key
)
SELECT project_name, table_name,
       max(text) FILTER (prop_key = 'owner') AS owner,
       max(text) FILTER (prop_key = 'partitioned') AS partitioned,
       (max(len(string_split(text, ','))) FILTER (prop_key = 'columns'))::INT AS cols_cnt,
       max(number) FILTER (prop_key = 'totalNumberFiles') AS toal_num_files,
       max(number) FILTER (prop_key = 'totalFileSize') AS total_fize_size,
       max(number) FILTER (prop_key = 'lastAccessTime') AS last_access_time,
       max(number) FILTER (prop_key = 'lastUpdateTime') AS last_update_time,
       CASE right(table_name, 2) WHEN '_d' THEN 10 WHEN '_w' THEN 20 WHEN '_m' THEN 30 ELSE 80 END
           AS freq,
       statis_date
FROM properties
GROUP BY project_name, table_name, statis_date
