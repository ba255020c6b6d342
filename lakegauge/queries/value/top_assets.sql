WITH scores AS (SELECT * FROM table_scores WHERE statis_date = DATE '2023-12-31')
SELECT project_name,
       row_number() OVER (PARTITION BY project_name ORDER BY ivi_score DESC, table_name)::INT
               AS place,
       table_name, ivi_score,
       coalesce(ivi_score / nullif(sum(ivi_score) OVER (PARTITION BY project_name), 0), 0)
           AS value_share
FROM (${daily_values})
QUALIFY place <= 10
