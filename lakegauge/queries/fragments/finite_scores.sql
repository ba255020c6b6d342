SELECT * FROM (SELECT DISTINCT * FROM table_scores)
UNPIVOT (score FOR score_name IN (null_score, uniq_score, stab_score, time_score))
WHERE isfinite(score)
