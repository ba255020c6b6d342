WITH cells AS (
    SELECT row_no, check_id, unnest(features) AS x, generate_subscripts(features, 1) AS position
    FROM (
        SELECT row_number() OVER () AS row_no, check_id,
               [age, height_cm, weight_kg, systolic, glucose, form_version] AS features
        FROM (${finite_checkups})
    )
), ranges AS (SELECT position, min(x) AS low, max(x) AS high FROM cells GROUP BY ALL)
SELECT check_id,
       list(CASE WHEN low < high THEN (x - low) / (high - low) WHEN x = low THEN 0.5 END
            ORDER BY position) AS norm_features
FROM cells JOIN ranges USING (position)
GROUP BY row_no, check_id
