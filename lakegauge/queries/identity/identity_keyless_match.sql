WITH decisive AS (
    SELECT document, number, min(oneid) AS holder
    FROM (${master}) UNPIVOT (number FOR document IN (hzhm, jkkh, jkdabh))
    WHERE regexp_matches(number, '[1-9]')
    GROUP BY ALL
    HAVING count(DISTINCT oneid) = 1
), keyless AS (
    SELECT * FROM person_staging UNPIVOT INCLUDE NULLS (number FOR document IN (hzhm, jkkh, jkdabh))
    WHERE NOT regexp_matches(coalesce(jmsfzh, ''), '[1-9]')
)
SELECT record_id,
       CASE count(DISTINCT holder) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'conflict' END
           AS status,
       if(status = 'matched', min(holder), NULL) AS oneid,
       if(status = 'matched', arg_min(document, list_position(['hzhm', 'jkkh', 'jkdabh'], document))
           FILTER (holder IS NOT NULL), NULL) AS matched_by
FROM keyless LEFT JOIN decisive USING (document, number)
GROUP BY record_id
