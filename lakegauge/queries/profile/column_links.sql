WITH tallies AS (
    SELECT table_name, column_name, is_text, cell, count(*) AS cells FROM (
        SELECT 'person_staging' AS table_name, ${linkable_cells} FROM person_staging
        UNION ALL SELECT 'person_master', ${linkable_cells} FROM person_master
        UNION ALL SELECT 'checkups_d', ${linkable_cells} FROM checkups_d
        UNION ALL SELECT 'corps_m', ${linkable_cells} FROM corps_m
        UNION ALL SELECT 'clinics', ${linkable_cells} FROM clinics
    )
    WHERE is_text IS NOT NULL AND cell <> ''
    GROUP BY ALL
), totalled AS (
    SELECT *, count(*) OVER whole AS value_cnt, sum(cells) OVER whole AS filled_cnt
    FROM tallies
    WINDOW whole AS (PARTITION BY table_name, column_name)
)
SELECT one.table_name AS from_table, one.column_name AS from_column,
       other.table_name AS to_table, other.column_name AS to_column,
       value_cnt, count(*) AS shared_cnt, count(*) / value_cnt AS containment,
       filled_cnt, filled_cnt - sum(one.cells) AS orphan_cnt
FROM totalled one JOIN tallies other USING (is_text, cell)
WHERE one.table_name <> other.table_name
GROUP BY from_table, from_column, to_table, to_column, value_cnt, filled_cnt
