SELECT statis_date, freq, ${observed} AS observed_freq, count(*) AS table_cnt,
       count(*) - count(last_update_time) AS unknown_cnt,
       table_cnt / sum(table_cnt) OVER (PARTITION BY statis_date, freq) AS freq_share,
       1 - (observed_freq - freq) / 100 AS time_score
FROM (SELECT DISTINCT *, ${age} AS age FROM table_meta)
GROUP BY statis_date, freq, observed_freq
