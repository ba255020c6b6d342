WITH counts AS (SELECT DISTINCT * FROM table_counts), meta AS (SELECT DISTINCT * FROM table_meta),
history AS (
    SELECT project_name, table_name, avg(row_cnt) AS mean_rows, stddev_pop(row_cnt) AS stddev_rows
    FROM counts
    GROUP BY ALL
)
SELECT scored.* REPLACE (${stab_score} AS stab_score)
FROM (${scored}) scored JOIN history USING (project_name, table_name)
WHERE statis_date = DATE '2024-02-29'
