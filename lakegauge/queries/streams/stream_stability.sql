SELECT project_name, table_name, latest_date, latest_rows, count(*) AS day_cnt,
       avg(row_cnt) AS mean_rows, stddev_pop(row_cnt::HUGEINT - latest_rows) AS stddev_rows,
       ${stab_score} AS stab_score
FROM (
    SELECT *, max(statis_date) OVER alike AS latest_date,
           arg_max(row_cnt, statis_date) OVER alike AS latest_rows
    FROM (SELECT DISTINCT * FROM table_counts)
    WINDOW alike AS (PARTITION BY project_name, table_name)
)
WHERE statis_date >= latest_date - 30
GROUP BY project_name, table_name, latest_date, latest_rows
