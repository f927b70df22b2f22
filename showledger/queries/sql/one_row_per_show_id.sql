SELECT DISTINCT ON (show_id) *, count(*) OVER (PARTITION BY show_id) - 1 AS dropped_rows
FROM clean_titles
WHERE show_id IS NOT NULL
ORDER BY ALL NULLS LAST
