SELECT * EXCLUDE (statis_date) FROM person_master
WHERE statis_date = (SELECT max(statis_date) FROM person_master)
