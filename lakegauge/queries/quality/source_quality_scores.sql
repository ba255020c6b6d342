WITH daily AS (
    SELECT source_system, statis_date, count(*) AS row_cnt, count(DISTINCT whole) AS distinct_cnt,
           sum(len([cell FOR cell IN whole IF coalesce(cell, '') = '']))::BIGINT AS null_cnt
    FROM (SELECT *, [jmsfzh, sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh] AS whole
          FROM person_staging)
    GROUP BY ALL
)
SELECT source_system, statis_date, row_cnt, distinct_cnt, null_cnt,
       null_cnt / (row_cnt * 8) AS null_score, distinct_cnt / row_cnt AS uniq_score,
       ${stab_score} AS stab_score
FROM (
    SELECT *, avg(row_cnt) OVER recent AS mean_rows, stddev_pop(row_cnt) OVER recent AS stddev_rows
    FROM daily
    WINDOW recent AS (PARTITION BY source_system ORDER BY statis_date
                      RANGE INTERVAL 30 DAY PRECEDING)
)
