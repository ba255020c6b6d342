WITH snapshots AS (
    SELECT DISTINCT *, ${age} AS age, ${observed} > freq AS overdue
    FROM table_meta
    WHERE last_update_time IS NOT NULL
), islands AS (
    SELECT *, max(statis_date) OVER (PARTITION BY project_name, table_name) AS newest,
           row_number() OVER (PARTITION BY project_name, table_name ORDER BY statis_date)
           - row_number() OVER (PARTITION BY project_name, table_name, overdue ORDER BY statis_date)
               AS island
    FROM snapshots
)
SELECT project_name, table_name, min(statis_date) AS first_date, max(statis_date) AS last_date,
       count(*) AS snapshot_cnt, max(age) AS max_age, last_date = newest AS ongoing
FROM islands
WHERE overdue
GROUP BY project_name, table_name, island, newest
