WITH names AS (
    SELECT unnest(['jmsfzh', 'sjhm', 'cysjhm', 'xm', 'cyxm', 'hzhm', 'jkkh', 'jkdabh'])
        AS column_name
), tallies AS (
    SELECT column_name, cell, count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY column_name) AS p
    FROM person_staging
    UNPIVOT (cell FOR column_name IN (jmsfzh, sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh))
    WHERE cell <> ''
    GROUP BY column_name, cell
)
SELECT column_name, coalesce(sum(cnt), 0)::BIGINT AS value_cnt, count(cell) AS distinct_cnt,
       coalesce(-sum(p * log2(p)), 0) AS entropy_bits,
       first(cell ORDER BY cnt DESC, cell) AS top_value, coalesce(max(cnt), 0) AS top_cnt
FROM names LEFT JOIN tallies USING (column_name)
GROUP BY column_name
