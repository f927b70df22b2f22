WITH old_documents AS (
    SELECT DISTINCT ON (show_id) * FROM clean_titles
    WHERE show_id IS NOT NULL AND type IN ('Movie', 'TV Show')
    ORDER BY ALL NULLS LAST
),
documents AS (
    SELECT * FROM old_documents ANTI JOIN winning_updates USING (show_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, withdrawn) FROM winning_updates
    WHERE type IN ('Movie', 'TV Show') AND NOT withdrawn
)
SELECT show_id AS doc_id, * EXCLUDE show_id
FROM (
    SELECT *, 'export' AS origin FROM (FROM documents INTERSECT FROM old_documents)
    UNION ALL
    SELECT *, 'change' FROM (FROM documents EXCEPT FROM old_documents)
)
