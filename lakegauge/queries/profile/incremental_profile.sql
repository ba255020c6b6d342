WITH daily AS (
    SELECT 'person_staging' AS table_name, statis_date, ${row_summary}
    FROM (${with_copies} FROM person_staging GROUP BY ALL) GROUP BY statis_date
    UNION ALL
    SELECT 'person_master', statis_date, ${row_summary}
    FROM (${with_copies} FROM person_master GROUP BY ALL) GROUP BY statis_date
    UNION ALL
    SELECT 'checkups_d', statis_date, ${row_summary}
    FROM (${with_copies} FROM checkups_d GROUP BY ALL) GROUP BY statis_date
)
SELECT *,
       (sum(row_cnt) OVER to_date)::BIGINT AS total_rows,
       (sum(distinct_cnt) OVER to_date)::BIGINT AS total_distinct,
       (sum(null_cnt) OVER to_date)::BIGINT AS total_nulls
FROM daily
WINDOW to_date AS (PARTITION BY table_name ORDER BY statis_date)
