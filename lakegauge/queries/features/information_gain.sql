WITH cells AS (
    SELECT risk_class,
           unnest(['age', 'height_cm', 'weight_kg', 'systolic', 'glucose']) AS feature_name,
           unnest([age, height_cm, weight_kg, systolic, glucose]) AS x,
           unnest([[18, 45, 65], [150, 170], [50, 80], [90, 120, 140],
                   [3.9, 6.1, 7.8, 11.1]]) AS cuts
    FROM checkups_d
    WHERE risk_class <> ''
), shares AS (
    SELECT feature_name, bin,
           count(*) OVER (PARTITION BY feature_name, risk_class)
               / count(*) OVER (PARTITION BY feature_name) AS overall,
           count(*) OVER (PARTITION BY feature_name, bin, risk_class)
               / count(*) OVER (PARTITION BY feature_name, bin) AS within_bin
    FROM (
        SELECT *, if(NOT isnan(x), len([cut FOR cut IN cuts IF cut <= x]), -1) AS bin FROM cells
    )
)
SELECT feature_name, count(DISTINCT bin)::INT AS bin_cnt,
       -favg(log2(overall)) AS label_entropy, -favg(log2(within_bin)) AS binned_entropy,
       if(label_entropy - binned_entropy < 1e-9, 0, label_entropy - binned_entropy) AS gain
FROM shares
GROUP BY feature_name
