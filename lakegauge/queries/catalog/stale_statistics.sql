WITH counted AS (
    SELECT DISTINCT project_name, table_name, row_cnt AS counted_rows
    FROM table_counts
    WHERE statis_date = DATE '2024-02-29'
), claimed AS (
    SELECT project_name, table_name, max(try_cast(prop_value AS BIGINT))
        FILTER (prop_key = 'numRows' AND regexp_full_match(prop_value, '[0-9]{1,18}'))
        AS claimed_rows
    FROM table_props
    GROUP BY ALL
)
SELECT project_name, table_name, counted_rows, claimed_rows, claimed_rows - counted_rows AS row_gap,
       CASE WHEN counted_rows IS NULL THEN 'not_counted'
            WHEN claimed_rows IS NULL THEN 'no_statistics'
            WHEN row_gap = 0 THEN 'fresh'
            ELSE 'stale'
       END AS status
FROM counted FULL JOIN claimed USING (project_name, table_name)
