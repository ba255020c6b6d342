WITH counts AS (
    SELECT 'default' AS project_name, *, DATE '2024-03-02' AS statis_date FROM (${default_profile})
    UNION
    SELECT * FROM table_counts WHERE project_name = 'default' AND statis_date < DATE '2024-03-02'
), meta AS (SELECT * FROM (${harvested}) WHERE statis_date = DATE '2024-03-02'),
scores AS (${scored})
SELECT project_name, table_name, cols_cnt, freq, row_cnt, distinct_cnt, null_cnt,
       null_score, uniq_score, stab_score, time_score, bvi_score, ivi_score, cvi_score, statis_date
FROM (${daily_values})
JOIN scores USING (project_name, table_name, statis_date)
JOIN counts USING (project_name, table_name, statis_date)
JOIN meta USING (project_name, table_name, statis_date)
