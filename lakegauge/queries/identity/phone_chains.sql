WITH RECURSIVE changes AS (
    SELECT DISTINCT ON (cysjhm) cysjhm AS former_phone, sjhm AS next_phone
    FROM person_staging
    WHERE cysjhm <> sjhm AND regexp_matches(cysjhm, '[1-9]') AND regexp_matches(sjhm, '[1-9]')
    ORDER BY updated_at DESC NULLS LAST, record_id DESC
), walks AS (
    SELECT former_phone, next_phone AS reached, [former_phone] AS visited FROM changes
    UNION ALL
    SELECT walks.former_phone, next_phone, list_append(visited, reached)
    FROM walks JOIN changes ON reached = changes.former_phone
    WHERE NOT list_contains(visited, reached)
)
SELECT former_phone, next_phone, reached AS current_phone, len(visited) AS hops,
       reached IS NULL AS loops
FROM changes
LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT former_phone FROM changes))
    USING (former_phone)
