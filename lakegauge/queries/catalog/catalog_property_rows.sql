SELECT project_name, statis_date, line_no, table_name, prop_key, prop_value
FROM (${block_lines})
WHERE prop_key IS NOT NULL
