SELECT year_added, genre,
       coalesce(sum(weight) FILTER (origin = 'catalog'), 0) AS weight_before,
       coalesce(sum(weight) FILTER (origin = 'update' OR update_id IS NULL), 0) AS weight_after
FROM (
    SELECT origin, show_id, year_added, unnest(genres) AS genre, 1 / len(genres) AS weight
    FROM parsed
    WHERE origin != 'export' AND is_show AND year_added IS NOT NULL
)
LEFT JOIN winning_updates USING (show_id)
GROUP BY year_added, genre
