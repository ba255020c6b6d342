-- Each table's column lists, split character by character at the commas outside brackets.
WITH lists AS (
    SELECT project_name, table_name, statis_date, prop_key, max(prop_value) AS listed
    FROM (${block_lines})
    WHERE prop_key IN ('columns', 'partitionColumns')
    GROUP BY ALL
), letters AS (
    SELECT listed, unnest(chars) AS letter, generate_subscripts(chars, 1) AS place
    FROM (
        SELECT DISTINCT listed, string_split(regexp_extract(listed, '(?s)\{(.*)\}', 1), '') AS chars
        FROM lists
    )
), marked AS (
    SELECT *, letter = ',' AND sum((letter IN ('(', '<'))::INT - (letter IN (')', '>'))::INT)
        OVER (PARTITION BY listed ORDER BY place) <= 0 AS separates
    FROM letters
), entries AS (
    SELECT listed, entry_no, trim(string_agg(letter, '' ORDER BY place), ' ') AS entry
    FROM (
        SELECT *, sum(separates::INT) OVER (PARTITION BY listed ORDER BY place) AS entry_no
        FROM marked
    )
    WHERE NOT separates
    GROUP BY listed, entry_no
), split AS (
    SELECT listed, list(entry ORDER BY entry_no) AS entries
    FROM entries WHERE entry <> '' GROUP BY 1
)
SELECT lists.*,
       if(contains(listed, '{') AND contains(listed, '}'), coalesce(entries, []), NULL) AS entries
FROM lists LEFT JOIN split USING (listed)
