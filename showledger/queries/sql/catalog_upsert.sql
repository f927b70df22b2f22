SELECT *, NULL::BIGINT AS last_update_id
FROM (SELECT DISTINCT ON (show_id) * FROM clean_titles ORDER BY ALL NULLS LAST)
ANTI JOIN winning_updates USING (show_id)
WHERE show_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE withdrawn FROM winning_updates WHERE NOT withdrawn
