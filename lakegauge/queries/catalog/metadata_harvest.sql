SELECT * FROM (${harvested})
