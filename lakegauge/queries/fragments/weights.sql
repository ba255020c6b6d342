-- From a table called cells (pool, indicator, x): the entropy weights within each pool.
SELECT *, coalesce(d / nullif(sum(d) OVER pooled, 0), 1 / count(*) OVER pooled) AS weight
FROM (
    SELECT pool, indicator, count(*) AS n, any_value(total) AS total,
           coalesce(-fsum(if(x > 0, x / total * ln(x / total), 0)) / nullif(ln(n), 0), 0)
               AS entropy,
           if(1 - entropy < 1e-9, 0, 1 - entropy) AS d
    FROM (SELECT *, fsum(x) OVER (PARTITION BY pool, indicator) AS total FROM cells)
    GROUP BY pool, indicator
)
WINDOW pooled AS (PARTITION BY pool)
