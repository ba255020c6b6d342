WITH scores AS (SELECT * FROM table_scores),
cells AS (
    SELECT *, statis_date AS pool,
           x / nullif(fsum(x) FILTER (indicator = 'null_score') OVER (PARTITION BY statis_date), 0)
               AS p
    FROM (${valued_cells})
), entropies AS (
    SELECT pool, indicator, -fsum(if(p > 0, p * ln(p), p)) / nullif(ln(count(*)), 0) AS entropy,
           3 - sum(entropy) OVER (PARTITION BY pool) AS divisor
    FROM cells
    GROUP BY pool, indicator
), weights AS (
    SELECT *, if(abs(divisor) > 1e-9, (1 - entropy) / divisor, NULL) AS weight FROM entropies
)
SELECT * FROM (${indices})
