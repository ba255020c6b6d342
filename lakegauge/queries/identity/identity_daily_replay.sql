WITH daily AS (
    SELECT DISTINCT ON (jmsfzh, statis_date) * FROM person_staging WHERE jmsfzh <> ''
    ORDER BY updated_at DESC NULLS LAST, record_id DESC
), accumulated AS (
    SELECT jmsfzh, min(statis_date) AS first_seen, max(statis_date) AS last_seen,
           arg_max(COLUMNS(['sjhm', 'cysjhm', 'xm', 'cyxm', 'hzhm', 'jkkh', 'jkdabh']), statis_date)
    FROM daily
    GROUP BY jmsfzh
)
SELECT jmsfzh, ${overlaid},
       coalesce(m.oneid, ((${highest_id}) + row_number() OVER (
           PARTITION BY m.oneid IS NULL ORDER BY first_seen, jmsfzh
       ))::VARCHAR) AS oneid,
       m.oneid AS prior_oneid, if(m.oneid IS NULL, first_seen, NULL) AS added_on, last_seen
FROM (SELECT DISTINCT * FROM (${master})) m FULL JOIN accumulated s USING (jmsfzh)
