SELECT source_system, date_trunc('hour', updated_at) AS hour_start, count(*) AS record_cnt,
       count(*) FILTER (coalesce(jmsfzh, '') = '') AS keyless_cnt,
       count(*) FILTER (jmsfzh <> '' AND in_master) AS known_cnt,
       record_cnt - keyless_cnt - known_cnt AS new_cnt,
       count(*) FILTER (statis_date > updated_at::DATE) AS late_cnt
FROM (SELECT DISTINCT *, jmsfzh IN (SELECT jmsfzh FROM (${master})) AS in_master
      FROM person_staging)
WHERE updated_at IS NOT NULL
GROUP BY 1, 2
