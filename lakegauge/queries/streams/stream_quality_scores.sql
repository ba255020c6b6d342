SELECT DISTINCT project_name, table_name, statis_date,
       coalesce(null_cnt / nullif(row_cnt::DOUBLE * cols_cnt, 0), 0) AS null_score,
       coalesce(distinct_cnt / nullif(row_cnt, 0), 0) AS uniq_score,
       age AS act_freq, 1 - (${observed} - freq) / 100 AS time_score
FROM table_counts
JOIN (SELECT *, ${age} AS age FROM table_meta) USING (project_name, table_name, statis_date)
