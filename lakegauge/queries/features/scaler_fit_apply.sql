WITH cells AS (
    SELECT *, statis_date < DATE '2024-02-23' AS is_past, ${glucose_bin} AS bin,
           unnest(['age', 'weight', 'systolic']) AS feature, unnest([age, weight_kg, systolic]) AS x
    FROM (SELECT row_number() OVER () AS row_no, * FROM (${finite_checkups}))
), ranges AS (SELECT feature, min(x) AS low, max(x) AS high FROM cells WHERE is_past GROUP BY ALL),
means AS (SELECT bin, avg(glucose) AS glucose_smooth FROM cells WHERE is_past GROUP BY ALL)
SELECT check_id, max(scaled) FILTER (feature = 'age') AS age_scaled,
       max(scaled) FILTER (feature = 'weight') AS weight_scaled,
       max(scaled) FILTER (feature = 'systolic') AS systolic_scaled, glucose_smooth
FROM (
    SELECT *, CASE WHEN low < high THEN (x - low) / (high - low)
                   WHEN low = high AND x IS NOT NULL THEN 0.5 END AS scaled
    FROM cells LEFT JOIN ranges USING (feature) LEFT JOIN means USING (bin)
    WHERE NOT is_past
)
GROUP BY row_no, check_id, glucose_smooth
