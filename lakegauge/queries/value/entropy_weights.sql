WITH scores AS (SELECT * FROM table_scores),
cells AS (SELECT *, statis_date AS pool FROM (${valued_cells}))
SELECT pool AS statis_date, indicator AS score_name, n AS table_cnt, total AS score_total,
       entropy, weight
FROM (${weights})
