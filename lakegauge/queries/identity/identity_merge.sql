SELECT * FROM (${merged})
