-- From tables called cells and weights: the three value indices.
SELECT project_name, table_name, sum(weight * x * emphasis) AS bvi_score,
       sum(weight * x ORDER BY indicator) AS ivi_score, ivi_score AS cvi_score, statis_date
FROM cells JOIN weights USING (pool, indicator)
GROUP BY project_name, table_name, statis_date
