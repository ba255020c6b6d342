WITH repaired AS (${repaired}),
records AS (
    SELECT * FROM (SELECT DISTINCT * FROM person_staging)
    JOIN (${verdicts}) USING (record_id, source_system)
), latest AS (
    SELECT DISTINCT ON (clean_key) * REPLACE (clean_key AS jmsfzh) FROM records
    WHERE clean_key IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, record_id DESC
), merged AS (
    SELECT jmsfzh AS person_key, ${overlaid}, m.oneid IS NOT NULL AS is_known,
           coalesce(m.oneid, ((${highest_id}) + (SELECT count(*) FROM repaired WHERE reissued)
               + row_number() OVER (PARTITION BY m.oneid IS NULL ORDER BY jmsfzh))::VARCHAR) AS oneid,
           if(reissued, NULL, m.oneid) AS kept_oneid
    FROM repaired m FULL JOIN latest s USING (jmsfzh)
), decisive AS (
    SELECT document, number, min(person_key) AS holder
    FROM merged UNPIVOT (number FOR document IN (hzhm, jkkh, jkdabh))
    WHERE regexp_matches(number, '[1-9]')
    GROUP BY ALL
    HAVING count(*) = 1
), traced AS (
    SELECT record_id, source_system, verdict, clean_key, count(DISTINCT holder) AS holders,
           coalesce(clean_key, if(holders = 1, min(holder), NULL)) AS person_key
    FROM records UNPIVOT INCLUDE NULLS (number FOR document IN (hzhm, jkkh, jkdabh))
    LEFT JOIN decisive USING (document, number)
    GROUP BY record_id, source_system, verdict, clean_key
)
SELECT record_id, source_system, verdict,
       CASE WHEN clean_key IS NOT NULL THEN if(is_known, 'known', 'new')
            WHEN holders = 0 THEN 'unmatched' WHEN holders = 1 THEN 'matched' ELSE 'conflict'
       END AS status,
       person_key, xm, sjhm, oneid, kept_oneid
FROM traced LEFT JOIN merged USING (person_key)
