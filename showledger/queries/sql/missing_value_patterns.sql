SELECT type, missing_columns, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY type) AS share
FROM (
    SELECT type, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells,
           ['show_id', 'type', 'title', 'director', 'cast_members', 'country', 'date_added',
            'release_year', 'rating', 'duration', 'listed_in', 'description'] AS names,
           array_to_string(list_where(names, [x IS NULL FOR x IN cells]), ',') AS missing_columns
    FROM clean_titles
    WHERE type IN ('Movie', 'TV Show')
)
GROUP BY type, missing_columns
