WITH cells AS (SELECT *, statis_date AS pool FROM (${valued_cells})), weights AS (${weights})
SELECT * FROM (${indices})
