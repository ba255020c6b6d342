SELECT project_name, statis_date, count(*) AS table_cnt, count(*) FILTER (usable) AS usable_cnt,
       avg(null_cnt / cells) FILTER (usable) AS mean_null_score,
       avg(distinct_cnt / row_cnt) FILTER (usable) AS mean_uniq_score,
       sum(null_cnt) FILTER (usable) / sum(cells) FILTER (usable) AS pooled_null_score,
       sum(distinct_cnt) FILTER (usable) / sum(row_cnt) FILTER (usable) AS pooled_uniq_score
FROM (
    SELECT DISTINCT *, row_cnt::HUGEINT * cols_cnt AS cells,
           row_cnt > 0 AND cols_cnt > 0 AND distinct_cnt >= 0 AND null_cnt >= 0 AS usable
    FROM table_counts JOIN table_meta USING (project_name, table_name, statis_date)
)
GROUP BY ALL
