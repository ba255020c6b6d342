WITH people AS (
    SELECT jmsfzh, min(oneid) AS claimed_oneid, count(DISTINCT oneid) AS id_cnt,
           any_value(sjhm ORDER BY oneid, sjhm) AS sjhm,
           any_value(cysjhm ORDER BY oneid, cysjhm) AS cysjhm,
           any_value(xm ORDER BY oneid, xm) AS xm,
           any_value(cyxm ORDER BY oneid, cyxm) AS cyxm,
           any_value(hzhm ORDER BY oneid, hzhm) AS hzhm,
           any_value(jkkh ORDER BY oneid, jkkh) AS jkkh,
           any_value(jkdabh ORDER BY oneid, jkdabh) AS jkdabh,
           jmsfzh > min(jmsfzh) OVER (PARTITION BY claimed_oneid) AS reissued
    FROM (${master})
    WHERE jmsfzh <> ''
    GROUP BY jmsfzh
)
SELECT jmsfzh, sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh,
       if(reissued,
          ((${highest_id}) + row_number() OVER (PARTITION BY reissued ORDER BY jmsfzh))::VARCHAR,
          claimed_oneid) AS oneid,
       claimed_oneid, id_cnt, reissued
FROM people
