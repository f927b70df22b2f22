SELECT show_id, row_count, versions,
       array_to_string([names[i] FOR i IN range(1, 13) IF differs[i]], ',') AS differing_columns
FROM (
    SELECT show_id, count(*) AS row_count, count(DISTINCT cells) AS versions, list(cells) AS copies,
           [len(list_distinct([[copy[i]] FOR copy IN copies])) > 1 FOR i IN range(1, 13)] AS differs,
           ['show_id', 'type', 'title', 'director', 'cast_members', 'country', 'date_added',
            'release_year', 'rating', 'duration', 'listed_in', 'description'] AS names
    FROM (SELECT show_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM clean_titles)
    GROUP BY show_id
)
WHERE show_id IS NOT NULL AND row_count > 1
