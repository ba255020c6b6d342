SELECT project_name, table_name, score_name, statis_date,
       lag(statis_date) OVER series AS old_date, lag(score) OVER series AS old_score,
       score AS new_score,
       if(score_name = 'null_score', new_score - old_score, old_score - new_score) AS worsening
FROM (${finite_scores})
WINDOW series AS (PARTITION BY project_name, table_name, score_name ORDER BY statis_date)
QUALIFY worsening > 0.05::DOUBLE
