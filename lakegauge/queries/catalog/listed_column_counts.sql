SELECT project_name, table_name, statis_date,
       len(string_split(listed, ','))::INT AS comma_cnt,
       len(entries)::INT AS entry_cnt,
       comma_cnt - entry_cnt AS overcount
FROM (${column_lists})
WHERE prop_key = 'columns'
