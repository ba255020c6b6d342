SELECT project_name, table_name, statis_date,
       row_number() OVER (
           PARTITION BY project_name, table_name, statis_date ORDER BY is_partition, position
       )::INT AS ordinal,
       column_name, column_type, is_partition
FROM (${listed_columns})
