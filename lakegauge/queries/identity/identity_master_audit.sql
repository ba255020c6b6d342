SELECT statis_date, column_name, shared_value, count(DISTINCT holder) AS holder_cnt,
       count(*) AS row_cnt, min(holder) AS first_holder
FROM (
    SELECT statis_date,
           unnest(['jmsfzh', 'oneid', 'hzhm', 'jkkh', 'jkdabh']) AS column_name,
           unnest([jmsfzh, oneid, hzhm, jkkh, jkdabh]) AS shared_value,
           unnest([oneid, jmsfzh, jmsfzh, jmsfzh, jmsfzh]) AS holder
    FROM person_master
    WHERE jmsfzh <> ''
)
WHERE shared_value <> ''
GROUP BY statis_date, column_name, shared_value
HAVING holder_cnt >= 2
