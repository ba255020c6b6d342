SELECT DISTINCT project_name, table_name, min(statis_date) OVER alike AS first_seen,
       statis_date AS last_seen, owner, partitioned, cols_cnt, toal_num_files, total_fize_size,
       last_access_time, last_update_time, freq
FROM table_meta
WINDOW alike AS (PARTITION BY project_name, table_name)
QUALIFY statis_date = max(statis_date) OVER alike
