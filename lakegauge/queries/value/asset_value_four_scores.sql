WITH complete AS (
    SELECT *, if(score_name = 'null_score', -score, score) AS merit
    FROM (${finite_scores})
    QUALIFY count(*) OVER (PARTITION BY project_name, table_name, statis_date) = 4
), cells AS (
    SELECT *, statis_date AS pool, score_name AS indicator,
           coalesce((merit - min(merit) OVER alike)
               / nullif(max(merit) OVER alike - min(merit) OVER alike, 0), 0.5) AS x
    FROM complete
    WINDOW alike AS (PARTITION BY statis_date, score_name)
)
SELECT project_name, table_name, statis_date, sum(weight * x) AS value_index
FROM cells JOIN (${weights}) USING (pool, indicator)
GROUP BY ALL
