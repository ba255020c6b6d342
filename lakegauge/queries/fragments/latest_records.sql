SELECT DISTINCT ON (jmsfzh) * FROM person_staging WHERE jmsfzh <> ''
ORDER BY updated_at DESC NULLS LAST, record_id DESC
