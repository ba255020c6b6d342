WITH scores AS (SELECT * FROM table_scores WHERE statis_date = DATE '2023-12-31')
SELECT * FROM (${daily_values})
