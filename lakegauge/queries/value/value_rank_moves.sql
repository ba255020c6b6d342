WITH scores AS (SELECT * FROM table_scores),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY statis_date ORDER BY ivi_score DESC) AS place
    FROM (${daily_values})
)
SELECT project_name, table_name, earlier.ivi_score AS old_value, later.ivi_score AS new_value,
       earlier.place AS old_rank, later.place AS new_rank, old_rank - new_rank AS places_gained
FROM (SELECT * FROM ranked WHERE statis_date = DATE '2023-12-24') earlier
FULL JOIN (SELECT * FROM ranked WHERE statis_date = DATE '2023-12-31') later
    USING (project_name, table_name)
