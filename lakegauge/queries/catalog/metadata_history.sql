WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY project_name, table_name ORDER BY statis_date)
        - row_number() OVER (
            PARTITION BY project_name, table_name, owner, partitioned, cols_cnt ORDER BY statis_date
        ) AS island
    FROM (SELECT DISTINCT * FROM table_meta)
), versions AS (
    SELECT project_name, table_name, owner, partitioned, cols_cnt, island,
           min(statis_date) AS valid_from, count(*) AS snapshot_cnt
    FROM islands
    GROUP BY ALL
)
SELECT project_name, table_name, (row_number() OVER in_order)::INT AS version_no,
       owner, partitioned, cols_cnt, valid_from, lead(valid_from) OVER in_order AS valid_to,
       snapshot_cnt
FROM versions
WINDOW in_order AS (PARTITION BY project_name, table_name ORDER BY valid_from)
