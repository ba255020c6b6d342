SELECT check_id,
       CASE WHEN age < 18 THEN 0 WHEN age < 45 THEN 1 WHEN age < 65 THEN 2 WHEN age >= 65 THEN 3 END
           AS age_bin,
       CASE WHEN systolic < 90 THEN 0 WHEN systolic < 120 THEN 1 WHEN systolic < 140 THEN 2
            WHEN systolic >= 140 THEN 3 END AS systolic_bin,
       ${glucose_bin} AS glucose_bin
FROM checkups_d
