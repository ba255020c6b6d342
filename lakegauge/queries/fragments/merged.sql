SELECT jmsfzh, ${overlaid},
       coalesce(m.oneid, ((${highest_id})
           + row_number() OVER (PARTITION BY m.oneid IS NULL ORDER BY jmsfzh))::VARCHAR) AS oneid,
       m.oneid AS prior_oneid,
       CASE WHEN m.oneid IS NULL THEN 'new' WHEN record_id IS NULL THEN 'kept' ELSE 'matched' END
           AS status,
       DATE '2024-03-02' AS statis_date
FROM (
    SELECT DISTINCT * FROM person_master WHERE statis_date = (
        SELECT max(statis_date) FROM person_master WHERE statis_date < DATE '2024-03-02'
    )
) m FULL JOIN (${latest_records}) s USING (jmsfzh)
