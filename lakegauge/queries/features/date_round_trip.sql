SELECT corp_id, founded,
       CASE WHEN coalesce(founded, '') = '' THEN 'missing'
            WHEN founded_on IS NULL THEN 'invalid'
            ELSE 'ok'
       END AS status,
       founded_on, founded_on::VARCHAR AS founded_text,
       (DATE '2024-03-02' - founded_on)::INT AS age_days
FROM (
    SELECT *, if(regexp_full_match(founded, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND founded >= '0001',
                 try_cast(founded AS DATE), NULL) AS founded_on
    FROM corps_m
)
