coalesce(s.sjhm, m.sjhm) AS sjhm, coalesce(s.cysjhm, m.cysjhm) AS cysjhm,
coalesce(s.xm, m.xm) AS xm, coalesce(s.cyxm, m.cyxm) AS cyxm, coalesce(s.hzhm, m.hzhm) AS hzhm,
coalesce(s.jkkh, m.jkkh) AS jkkh, coalesce(s.jkdabh, m.jkdabh) AS jkdabh
