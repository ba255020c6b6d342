WITH cells AS (
    SELECT generate_subscripts(embedding, 1) - 1 AS position, unnest(embedding)::DOUBLE AS x
    FROM embeddings
), counted AS (
    SELECT position,
           [count(*) FILTER (isfinite(x) AND x < -0.125), count(*) FILTER (x >= -0.125 AND x < 0),
            count(*) FILTER (x >= 0 AND x < 0.125), count(*) FILTER (isfinite(x) AND x >= 0.125)]
               AS counts
    FROM cells GROUP BY position
), measured AS (
    SELECT *, coalesce(-list_sum(
        [n / list_sum(counts) * log2(n / list_sum(counts)) FOR n IN counts IF n > 0]), 0
    ) AS entropy_bits
    FROM counted
)
SELECT position, counts, entropy_bits,
       coalesce(contrast / nullif(sum(contrast) OVER (), 0), 1 / count(*) OVER ()) AS weight
FROM (SELECT *, if(1 - entropy_bits / 2 < 1e-9, 0, 1 - entropy_bits / 2) AS contrast FROM measured)
