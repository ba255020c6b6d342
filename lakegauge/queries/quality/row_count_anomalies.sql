WITH counts AS (SELECT DISTINCT * FROM table_counts)
SELECT project_name, table_name, today.statis_date, today.row_cnt, count(*) AS history_cnt,
       median(past.row_cnt::DOUBLE) AS baseline,
       if(today.row_cnt < baseline, 'drop', 'surge') AS direction
FROM counts today JOIN counts past USING (project_name, table_name)
WHERE past.statis_date BETWEEN today.statis_date - 30 AND today.statis_date - 1
GROUP BY 1, 2, 3, 4
HAVING history_cnt >= 7 AND baseline > 0
   AND today.row_cnt NOT BETWEEN 0.5 * baseline AND 1.5 * baseline
