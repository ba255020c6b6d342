WITH scores AS (SELECT * FROM table_scores),
cells AS (SELECT *, (project_name, statis_date) AS pool FROM (${valued_cells})),
weights AS (${weights})
SELECT * FROM (${indices})
