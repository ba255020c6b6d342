WITH business AS (
    SELECT 'checkups_d' AS source_table, check_id AS row_id, jkkh AS link_value FROM checkups_d
    UNION ALL SELECT 'corps_m', corp_id, rep_jmsfzh FROM corps_m
), holders AS (
    SELECT source_table, link_value, count(DISTINCT oneid) AS ids, min(oneid) AS holder
    FROM (
        SELECT oneid, unnest(['checkups_d', 'corps_m']) AS source_table,
               unnest([jkkh, jmsfzh]) AS link_value
        FROM (${master})
    )
    GROUP BY ALL
)
SELECT source_table, row_id, link_value,
       CASE WHEN NOT regexp_matches(coalesce(link_value, ''), '[1-9]') THEN 'no_key'
            WHEN ids IS NULL THEN 'unknown'
            WHEN ids = 1 THEN 'tagged'
            ELSE 'ambiguous'
       END AS status,
       if(status = 'tagged', holder, NULL) AS oneid
FROM business LEFT JOIN holders USING (source_table, link_value)
