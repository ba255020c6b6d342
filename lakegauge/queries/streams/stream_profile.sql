SELECT statis_date, ${row_summary},
       null_cnt / (row_cnt * 16) AS null_score, distinct_cnt / row_cnt AS uniq_score
FROM (${with_copies} FROM checkups_d GROUP BY ALL)
GROUP BY statis_date
