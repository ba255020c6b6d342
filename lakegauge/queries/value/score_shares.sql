WITH scores AS (SELECT * FROM table_scores)
SELECT project_name, table_name, statis_date,
       max(p) FILTER (indicator = 'null_score') AS null_share,
       max(p) FILTER (indicator = 'stab_score') AS stab_share,
       max(p) FILTER (indicator = 'uniq_score') AS uniq_share
FROM (
    SELECT *, coalesce(x / nullif(sum(x) OVER (PARTITION BY statis_date, indicator), 0), 0) AS p
    FROM (${valued_cells})
)
GROUP BY ALL
