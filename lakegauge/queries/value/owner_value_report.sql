WITH counts AS (SELECT DISTINCT * FROM table_counts),
meta AS (SELECT * FROM (${harvested}) WHERE statis_date = DATE '2024-03-02'),
scores AS (${scored})
SELECT coalesce(owner, '') AS owner, count(*) AS table_cnt,
       coalesce(sum(total_fize_size), 0)::BIGINT AS total_bytes,
       count(*) FILTER (time_score < 1) AS overdue_cnt,
       sum(ivi_score) AS total_ivi, sum(bvi_score) AS total_bvi
FROM (${daily_values})
JOIN scores USING (project_name, table_name)
JOIN meta USING (project_name, table_name)
GROUP BY 1
