SELECT 'person_staging' AS table_name, ${row_summary}
FROM (${with_copies} FROM person_staging GROUP BY ALL)
UNION ALL SELECT 'person_master' AS table_name, ${row_summary}
FROM (${with_copies} FROM person_master GROUP BY ALL)
UNION ALL SELECT 'checkups_d' AS table_name, ${row_summary}
FROM (${with_copies} FROM checkups_d GROUP BY ALL)
UNION ALL SELECT 'corps_m' AS table_name, ${row_summary}
FROM (${with_copies} FROM corps_m GROUP BY ALL)
UNION ALL SELECT 'clinics' AS table_name, ${row_summary}
FROM (${with_copies} FROM clinics GROUP BY ALL)
