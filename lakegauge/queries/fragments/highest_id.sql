SELECT coalesce(max(try_cast(oneid AS HUGEINT)), -1) FROM person_master
WHERE regexp_full_match(oneid, '[0-9]{1,37}')
