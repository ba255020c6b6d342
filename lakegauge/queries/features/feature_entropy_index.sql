WITH smoothed AS (
    SELECT check_id, age::DOUBLE AS age, weight_kg, systolic::DOUBLE AS systolic,
           round(favg(glucose) OVER (PARTITION BY ${glucose_bin}), 12) AS glucose
    FROM (SELECT DISTINCT * FROM (${finite_checkups}))
    WHERE COLUMNS(['age', 'weight_kg', 'systolic', 'glucose']) IS NOT NULL
), cells AS (
    SELECT check_id, 'all' AS pool, indicator,
           coalesce((raw - min(raw) OVER alike)
               / nullif(max(raw) OVER alike - min(raw) OVER alike, 0), 0.5) AS x
    FROM smoothed UNPIVOT (raw FOR indicator IN (age, weight_kg, systolic, glucose))
    WINDOW alike AS (PARTITION BY indicator)
)
SELECT check_id, sum(weight * x) AS feature_index
FROM cells JOIN (${weights}) USING (pool, indicator)
GROUP BY check_id
