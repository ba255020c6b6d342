WITH snapshots AS (
    SELECT statis_date, jmsfzh, list_sort(list(DISTINCT oneid)) AS ids,
           list_sort(list(DISTINCT [oneid, sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh])) AS contents
    FROM person_master
    WHERE jmsfzh <> ''
    GROUP BY ALL
)
SELECT jmsfzh,
       CASE WHEN earlier.ids IS NULL THEN 'added'
            WHEN later.ids IS NULL THEN 'lost'
            WHEN earlier.ids <> later.ids THEN 'renumbered'
            ELSE 'updated'
       END AS change_kind,
       coalesce(earlier.ids, []) AS old_ids, coalesce(later.ids, []) AS new_ids
FROM (SELECT * FROM snapshots WHERE statis_date = DATE '2024-02-17') earlier
FULL JOIN (SELECT * FROM snapshots WHERE statis_date = DATE '2024-02-24') later USING (jmsfzh)
WHERE earlier.contents IS DISTINCT FROM later.contents
