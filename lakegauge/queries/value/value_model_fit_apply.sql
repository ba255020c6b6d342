WITH scores AS (SELECT * FROM table_scores),
cells AS (SELECT *, 'base' AS pool FROM (${valued_cells}) WHERE statis_date <= DATE '2023-12-24')
SELECT project_name, table_name, sum(coalesce(weight, 1 / 3) * x * emphasis) AS bvi_score,
       sum(coalesce(weight, 1 / 3) * x) AS ivi_score, ivi_score AS cvi_score, statis_date
FROM (${valued_cells}) LEFT JOIN (${weights}) USING (indicator)
WHERE statis_date > DATE '2023-12-24'
GROUP BY project_name, table_name, statis_date
