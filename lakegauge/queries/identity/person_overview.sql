WITH holders AS (
    SELECT kind, link, min(oneid) AS oneid
    FROM (${master}) UNPIVOT (link FOR kind IN (jmsfzh, jkkh))
    WHERE regexp_matches(link, '[1-9]')
    GROUP BY ALL
    HAVING count(DISTINCT oneid) = 1
), records AS (
    SELECT oneid, count(*) AS records, list_sort(list(DISTINCT source_system)) AS feeds
    FROM (SELECT DISTINCT * FROM person_staging) JOIN holders ON kind = 'jmsfzh' AND link = jmsfzh
    GROUP BY oneid
), visits AS (
    SELECT oneid, count(*) AS visits, sum(fee) AS fees, max(checked_at) AS last_checked_at,
           first(risk_class ORDER BY checked_at DESC NULLS LAST, check_id DESC) AS last_risk_class
    FROM (SELECT DISTINCT * FROM checkups_d) JOIN holders ON kind = 'jkkh' AND link = jkkh
    GROUP BY oneid
), companies AS (
    SELECT oneid, count(DISTINCT corp_id) AS corps
    FROM corps_m JOIN holders ON kind = 'jmsfzh' AND link = rep_jmsfzh
    GROUP BY oneid
)
SELECT oneid, coalesce(records, 0) AS record_cnt, coalesce(feeds, []) AS source_systems,
       coalesce(visits, 0) AS checkup_cnt, coalesce(fees, 0)::DECIMAL(20, 2) AS total_fee,
       last_checked_at, last_risk_class, coalesce(corps, 0) AS corp_cnt
FROM (SELECT DISTINCT oneid FROM (${master}))
LEFT JOIN records USING (oneid) LEFT JOIN visits USING (oneid) LEFT JOIN companies USING (oneid)
