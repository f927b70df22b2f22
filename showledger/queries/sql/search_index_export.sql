SELECT DISTINCT ON (show_id) show_id AS doc_id, * EXCLUDE show_id
FROM clean_titles
WHERE show_id IS NOT NULL AND type IN ('Movie', 'TV Show')
ORDER BY ALL NULLS LAST
