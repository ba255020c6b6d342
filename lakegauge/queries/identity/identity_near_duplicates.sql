WITH known AS (
    SELECT jmsfzh AS known_key, list(nullif(xm, '')) AS known_names
    FROM (${master})
    WHERE length(jmsfzh) = 18
    GROUP BY ALL
), unknown AS (
    SELECT jmsfzh AS new_key, list(nullif(xm, '')) AS new_names
    FROM person_staging ANTI JOIN known ON jmsfzh = known_key
    WHERE length(jmsfzh) = 18
    GROUP BY ALL
), sharing_a_half AS (
    SELECT * FROM unknown JOIN known ON left(new_key, 9) = left(known_key, 9)
    UNION ALL
    SELECT * FROM unknown JOIN known ON right(new_key, 9) = right(known_key, 9)
)
SELECT new_key, known_key, places[1]::INT AS differs_at,
       list_has_any(new_names, known_names) AS same_name
FROM (
    SELECT *, [n FOR n IN range(1, 19) IF new_key[n] <> known_key[n]] AS places FROM sharing_a_half
)
WHERE len(places) = 1
