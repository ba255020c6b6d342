SELECT corp_id, corp_name, founded, copies, count(*) OVER (PARTITION BY corp_id) AS id_versions
FROM (SELECT *, count(*) AS copies FROM corps_m GROUP BY ALL)
