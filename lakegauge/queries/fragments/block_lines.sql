SELECT * FROM (
    SELECT project_name, statis_date, line_no, result,
           last_value(if(opens, line_no, NULL) IGNORE NULLS) OVER listing AS first_line,
           last_value(if(opens, result[11:], NULL) IGNORE NULLS) OVER listing AS table_name,
           if(colon > 0, left(result, colon - 1), NULL) AS prop_key,
           if(colon > 0, substr(result, colon + 1), NULL) AS prop_value
    FROM (
        SELECT DISTINCT *, starts_with(result, 'tableName:') AS opens, instr(result, ':') AS colon
        FROM catalog_lines
        WHERE result <> ''
    )
    WINDOW listing AS (PARTITION BY project_name, statis_date ORDER BY line_no)
)
WHERE first_line IS NOT NULL
