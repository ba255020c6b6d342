WITH comparable AS (
    SELECT project_name, table_name
    FROM (${column_lists})
    WHERE prop_key = 'columns' AND entries IS NOT NULL
      AND statis_date IN (DATE '2024-03-01', DATE '2024-03-02')
    GROUP BY ALL
    HAVING count(*) = 2
), typed AS (
    SELECT project_name, table_name, column_name,
           arg_min(column_type, position) FILTER (statis_date = DATE '2024-03-01') AS old_type,
           arg_min(column_type, position) FILTER (statis_date = DATE '2024-03-02') AS new_type
    FROM (${listed_columns}) JOIN comparable USING (project_name, table_name)
    WHERE NOT is_partition AND column_type IS NOT NULL
    GROUP BY ALL
)
SELECT project_name, table_name, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped'
       END AS change_kind,
       old_type, new_type
FROM typed
WHERE old_type IS DISTINCT FROM new_type
