WITH old_documents AS (
    SELECT DISTINCT ON (show_id) * FROM clean_titles
    WHERE type IN ('Movie', 'TV Show')
    ORDER BY ALL NULLS LAST
),
new_documents AS (
    SELECT * EXCLUDE (update_id, withdrawn) FROM winning_updates
    WHERE type IN ('Movie', 'TV Show') AND NOT withdrawn
)
SELECT u.show_id AS doc_id,
       CASE WHEN o.type IS NULL THEN 'create' WHEN n.type IS NULL THEN 'delete' ELSE 'replace' END
           AS action,
       update_id
FROM winning_updates u
ANTI JOIN (FROM old_documents INTERSECT FROM new_documents) USING (show_id)
LEFT JOIN old_documents o ON o.show_id = u.show_id
LEFT JOIN new_documents n ON n.show_id = u.show_id
WHERE coalesce(o.type, n.type) IS NOT NULL
