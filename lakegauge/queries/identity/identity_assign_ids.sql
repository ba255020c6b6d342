SELECT jmsfzh,
       (row_number() OVER (ORDER BY jmsfzh) + (
           SELECT coalesce(max(try_cast(oneid AS BIGINT)), -1) FROM person_master
           WHERE regexp_full_match(oneid, '[0-9]{1,18}')
       ))::VARCHAR AS oneid,
       count(DISTINCT record_id) AS record_cnt
FROM person_staging ANTI JOIN (${master}) USING (jmsfzh)
WHERE jmsfzh <> ''
GROUP BY jmsfzh
