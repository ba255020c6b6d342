SELECT *, count(*) AS copies
