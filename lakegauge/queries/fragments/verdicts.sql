SELECT DISTINCT record_id, source_system,
       CASE WHEN coalesce(tidied, '') = '' THEN 'missing'
            WHEN replace(tidied, '0', '') = '' THEN 'placeholder'
            WHEN NOT regexp_full_match(tidied, '[0-9]{17}[0-9X]') THEN 'malformed'
            WHEN tidied <> jmsfzh THEN 'repaired'
            ELSE 'valid'
       END AS verdict,
       if(verdict IN ('valid', 'repaired'), tidied, NULL) AS clean_key
FROM (SELECT *, replace(trim(jmsfzh, ' '), 'x', 'X') AS tidied FROM person_staging)
