SELECT clinic_id, district, sum(cnt)::BIGINT AS row_cnt, count(*) AS class_cnt,
       -sum(p * log2(p)) AS entropy_bits
FROM (
    SELECT clinic_id, count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY clinic_id) AS p
    FROM checkups_d
    WHERE clinic_id IS NOT NULL AND risk_class <> ''
    GROUP BY clinic_id, risk_class
) LEFT JOIN clinics USING (clinic_id)
GROUP BY ALL
