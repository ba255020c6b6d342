WITH counts AS (SELECT DISTINCT * FROM table_counts), meta AS (SELECT DISTINCT * FROM table_meta)
SELECT * FROM (${scored})
