SELECT * FROM (
    SELECT DISTINCT project_name, table_name, statis_date,
        row_cnt, distinct_cnt, null_cnt, cols_cnt,
           [reason FOR reason IN [
               if(row_cnt < 0 OR distinct_cnt < 0 OR null_cnt < 0, 'negative', NULL),
               if(distinct_cnt > row_cnt, 'distinct_over_rows', NULL),
               if(row_cnt > 0 AND distinct_cnt = 0, 'no_distinct', NULL),
               if(null_cnt > row_cnt::HUGEINT * cols_cnt, 'blanks_over_cells', NULL)
           ] IF reason IS NOT NULL] AS reasons
    FROM table_counts LEFT JOIN table_meta USING (project_name, table_name, statis_date)
)
WHERE len(reasons) > 0
