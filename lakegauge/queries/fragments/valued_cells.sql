-- From a table called scores: one row per table, day and valued score, with its business emphasis.
SELECT project_name, table_name, statis_date, indicator, if(isfinite(raw) AND raw > 0, raw, 0) AS x,
       if(indicator = 'null_score', 0.2, 0.4)::DOUBLE AS emphasis
FROM (SELECT DISTINCT * FROM scores)
UNPIVOT INCLUDE NULLS (raw FOR indicator IN (null_score, stab_score, uniq_score))
