SELECT 'shared' AS project_name, *, DATE '2024-03-02' AS statis_date FROM (
    SELECT 'region' AS table_name, ${row_summary} FROM (${with_copies} FROM region GROUP BY ALL)
    UNION ALL SELECT 'nation', ${row_summary} FROM (${with_copies} FROM nation GROUP BY ALL)
    UNION ALL SELECT 'customer', ${row_summary} FROM (${with_copies} FROM customer GROUP BY ALL)
    UNION ALL SELECT 'supplier', ${row_summary} FROM (${with_copies} FROM supplier GROUP BY ALL)
    UNION ALL SELECT 'part', ${row_summary} FROM (${with_copies} FROM part GROUP BY ALL)
    UNION ALL SELECT 'orders', ${row_summary} FROM (${with_copies} FROM orders GROUP BY ALL)
    UNION ALL SELECT 'lineitem', ${row_summary} FROM (${with_copies} FROM lineitem GROUP BY ALL)
    UNION ALL SELECT 'events', ${row_summary} FROM (${with_copies} FROM events GROUP BY ALL)
    UNION ALL SELECT 'documents', ${row_summary} FROM (${with_copies} FROM documents GROUP BY ALL)
    UNION ALL SELECT 'embeddings', ${row_summary} FROM (${with_copies} FROM embeddings GROUP BY ALL)
    UNION ALL SELECT 'pages', ${row_summary} FROM (${with_copies} FROM pages GROUP BY ALL)
    UNION ALL SELECT 'benchmark', ${row_summary} FROM (${with_copies} FROM benchmark GROUP BY ALL)
    UNION ALL SELECT 'labels', ${row_summary} FROM (${with_copies} FROM labels GROUP BY ALL)
    UNION ALL
    SELECT 'conversations', ${row_summary} FROM (${with_copies} FROM conversations GROUP BY ALL)
)
UNION
SELECT * FROM table_counts WHERE statis_date = DATE '2024-03-02' AND project_name <> 'shared'
