WITH points AS (
    SELECT *, statis_date - DATE '2024-03-09' AS x,
           row_cnt - min(row_cnt) OVER (PARTITION BY project_name, table_name) AS y
    FROM (SELECT DISTINCT * FROM table_counts)
    WHERE statis_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-02' AND row_cnt >= 0
)
SELECT project_name, table_name, count(*) AS day_cnt, covar_pop(y, x) / var_pop(x) AS rows_per_day,
       avg(row_cnt) - rows_per_day * avg(x) AS forecast_rows,
       CASE WHEN max(y) = 0 THEN NULL WHEN corr(y, x) ** 2 < 1e-9 THEN 0 ELSE corr(y, x) ** 2 END
           AS r_squared
FROM points
GROUP BY project_name, table_name
HAVING day_cnt >= 2
