WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY jmsfzh ORDER BY updated_at, record_id)
        - row_number() OVER (PARTITION BY jmsfzh, sjhm ORDER BY updated_at, record_id) AS island
    FROM (SELECT DISTINCT * FROM person_staging)
    WHERE jmsfzh <> '' AND sjhm <> '' AND updated_at IS NOT NULL
), spells AS (
    SELECT jmsfzh, sjhm, min(updated_at) AS valid_from, min((updated_at, record_id)) AS opening,
           count(*) AS record_cnt
    FROM islands
    GROUP BY jmsfzh, sjhm, island
)
SELECT jmsfzh, row_number() OVER in_order AS spell_no, sjhm,
       lag(sjhm) OVER in_order AS previous_sjhm,
       valid_from, lead(valid_from) OVER in_order AS valid_to, record_cnt
FROM spells
WINDOW in_order AS (PARTITION BY jmsfzh ORDER BY opening)
