SELECT statis_date, grain,
       if(grain = 'all', '', project_name) AS project_name,
       if(grain = 'owner', coalesce(owner, ''), '') AS owner,
       count(*) AS table_cnt,
       count(*) - count(total_fize_size) AS unsized_cnt,
       coalesce(sum(toal_num_files), 0)::BIGINT AS file_cnt,
       coalesce(sum(total_fize_size), 0)::BIGINT AS total_bytes
FROM (
    SELECT *, unnest(['owner', 'project', 'all']) AS grain FROM (SELECT DISTINCT * FROM table_meta)
)
GROUP BY 1, 2, 3, 4
