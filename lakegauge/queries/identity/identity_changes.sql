SELECT DISTINCT jmsfzh, oneid, attribute_name, old_value, new_value,
       CASE WHEN new_value = '' THEN 'emptied'
            WHEN coalesce(old_value, '') = '' THEN 'filled'
            ELSE 'replaced'
       END AS change_kind,
       record_id, source_system
FROM (
    SELECT jmsfzh, oneid, record_id, source_system,
           unnest(['sjhm', 'cysjhm', 'xm', 'cyxm', 'hzhm', 'jkkh', 'jkdabh']) AS attribute_name,
           unnest([m.sjhm, m.cysjhm, m.xm, m.cyxm, m.hzhm, m.jkkh, m.jkdabh]) AS old_value,
           unnest([s.sjhm, s.cysjhm, s.xm, s.cyxm, s.hzhm, s.jkkh, s.jkdabh]) AS new_value
    FROM (${master}) m JOIN (${latest_records}) s USING (jmsfzh)
)
WHERE new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value
