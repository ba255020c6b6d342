WITH periods (period_name, first_day, last_day) AS (
    VALUES ('week', DATE '2024-02-22', DATE '2024-02-29'),
           ('month', DATE '2024-01-30', DATE '2024-02-29'),
           ('all', DATE '-infinity', DATE 'infinity')
), shifted AS (
    SELECT *, row_cnt::HUGEINT
        - min(row_cnt) OVER (PARTITION BY project_name, table_name, period_name) AS above_least
    FROM (SELECT DISTINCT * FROM table_counts)
    JOIN periods ON statis_date BETWEEN first_day AND last_day
)
SELECT project_name, table_name, period_name, count(*) AS day_cnt, avg(row_cnt) AS mean_rows,
       stddev_pop(above_least) AS stddev_rows, ${stab_score} AS stab_score
FROM shifted
GROUP BY project_name, table_name, period_name
