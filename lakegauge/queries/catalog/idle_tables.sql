SELECT * FROM (
    SELECT project_name, table_name, owner,
           greatest(if(last_access_time > 0, last_access_time, NULL),
                    if(last_update_time > 0, last_update_time, NULL)) AS last_used,
           floor((epoch(statis_date) - last_used) / 86400)::BIGINT AS idle_days,
           total_fize_size AS total_bytes,
           total_fize_size / nullif(sum(total_fize_size) OVER (PARTITION BY project_name), 0)
               AS project_share
    FROM (SELECT DISTINCT * FROM table_meta WHERE statis_date = DATE '2024-02-29')
)
WHERE idle_days >= 91
