SELECT project_name, table_name, c.statis_date AS counted_on, row_cnt, distinct_cnt, null_cnt,
       m.statis_date AS described_on, owner, cols_cnt, total_fize_size AS total_bytes, freq
FROM (
    SELECT DISTINCT ON (project_name, table_name) * FROM table_counts ORDER BY statis_date DESC
) c ASOF LEFT JOIN table_meta m USING (project_name, table_name, statis_date)
