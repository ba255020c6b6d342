CASE WHEN glucose < 3.9 THEN 0 WHEN glucose < 6.1 THEN 1 WHEN glucose < 7.8 THEN 2
     WHEN glucose < 11.1 THEN 3 WHEN NOT isnan(glucose) THEN 4 END
