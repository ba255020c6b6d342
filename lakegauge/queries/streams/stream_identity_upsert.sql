WITH latest AS (
    SELECT jmsfzh, any_value(COLUMNS(['sjhm', 'cysjhm', 'xm', 'cyxm', 'hzhm', 'jkkh', 'jkdabh'])
                             ORDER BY updated_at DESC NULLS LAST, record_id DESC)
    FROM person_staging
    WHERE jmsfzh <> ''
    GROUP BY jmsfzh
)
SELECT jmsfzh, ${overlaid},
       coalesce(m.oneid, ((${highest_id})
           + row_number() OVER (PARTITION BY m.oneid IS NULL ORDER BY jmsfzh))::VARCHAR) AS oneid,
       m.oneid AS prior_oneid
FROM (SELECT DISTINCT * FROM (${master})) m FULL JOIN latest s USING (jmsfzh)
