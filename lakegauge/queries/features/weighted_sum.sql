SELECT DISTINCT project_name, table_name, statis_date,
       if(isfinite(null_score), 0.2 * null_score, NULL) AS null_term,
       if(isfinite(stab_score), 0.4 * stab_score, NULL) AS stab_term,
       if(isfinite(uniq_score), 0.4 * uniq_score, NULL) AS uniq_term,
       null_term + stab_term + uniq_term AS weighted_score
FROM table_scores
