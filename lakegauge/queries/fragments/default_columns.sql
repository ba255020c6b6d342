SELECT table_name, unnest(tallies, recursive := true) FROM (
    SELECT 'person_staging' AS table_name, ${column_tallies} AS tallies FROM person_staging
    UNION ALL SELECT 'person_master', ${column_tallies} FROM person_master
    UNION ALL SELECT 'checkups_d', ${column_tallies} FROM checkups_d
    UNION ALL SELECT 'corps_m', ${column_tallies} FROM corps_m
    UNION ALL SELECT 'clinics', ${column_tallies} FROM clinics
)
