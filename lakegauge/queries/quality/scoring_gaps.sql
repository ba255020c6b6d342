WITH seen AS (
    SELECT project_name, table_name, statis_date, count(DISTINCT side) AS sides, min(side) AS side
    FROM (
        SELECT project_name, table_name, statis_date, 'counts' AS side FROM table_counts
        UNION ALL SELECT project_name, table_name, statis_date, 'metadata' FROM table_meta
    )
    WHERE statis_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
    GROUP BY ALL
), expected AS (
    SELECT project_name, table_name,
           unnest(generate_series(min(statis_date), max(statis_date), INTERVAL 1 DAY))::DATE
               AS statis_date
    FROM seen
    GROUP BY project_name, table_name
)
SELECT project_name, table_name, statis_date,
       CASE side WHEN 'counts' THEN 'metadata' WHEN 'metadata' THEN 'counts' ELSE 'both' END
           AS lacking
FROM expected LEFT JOIN seen USING (project_name, table_name, statis_date)
WHERE sides IS DISTINCT FROM 2
