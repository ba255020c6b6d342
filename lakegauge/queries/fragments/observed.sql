CASE WHEN age <= 1 THEN 10 WHEN age <= 7 THEN 20 WHEN age < 31 THEN 30 WHEN age < 91 THEN 50
     ELSE 80 END
