-- The four scores of every day, from tables called counts and meta without repeated rows.
SELECT project_name, table_name,
       coalesce(null_cnt / nullif(row_cnt::DOUBLE * cols_cnt, 0), 0) AS null_score,
       coalesce(distinct_cnt / nullif(row_cnt, 0), 0) AS uniq_score,
       ${stab_score} AS stab_score,
       1 - (${observed} - freq) / 100 AS time_score,
       statis_date
FROM (
    SELECT today.*, avg(past.row_cnt) AS mean_rows,
           stddev_pop(past.row_cnt::HUGEINT - today.row_cnt) AS stddev_rows
    FROM counts today JOIN counts past USING (project_name, table_name)
    WHERE past.statis_date BETWEEN today.statis_date - 30 AND today.statis_date
    GROUP BY ALL
) JOIN (SELECT *, ${age} AS age FROM meta) USING (project_name, table_name, statis_date)
