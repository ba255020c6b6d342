SELECT DISTINCT project_name, table_name, statis_date, freq,
       null_cnt / nullif(row_cnt::DOUBLE * cols_cnt, 0) AS null_score,
       distinct_cnt / nullif(row_cnt, 0) AS uniq_score,
       ${age} AS act_freq
FROM table_counts JOIN table_meta USING (project_name, table_name, statis_date)
WHERE statis_date = DATE '2024-02-29'
