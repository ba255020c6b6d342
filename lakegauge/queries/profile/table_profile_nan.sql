SELECT 'default' AS project_name, table_name, row_cnt, distinct_cnt,
       (null_cnt + nan_cnt)::BIGINT AS null_cnt, DATE '2024-03-02' AS statis_date
FROM (${default_profile})
JOIN (SELECT table_name, sum(nan_cells) AS nan_cnt FROM (${default_columns}) GROUP BY ALL)
    USING (table_name)
