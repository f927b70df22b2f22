SELECT show_id, title,
       concat_ws(
           ',',
           CASE WHEN show_id IS NULL THEN 'missing_id' END,
           CASE WHEN is_show IS NOT TRUE THEN 'bad_type' END,
           CASE WHEN added_date IS NULL THEN 'bad_date' END,
           CASE WHEN duration IS NOT NULL AND duration_num IS NULL
                     OR type = 'Movie' AND duration NOT LIKE '%min%'
                     OR type = 'TV Show' AND duration NOT LIKE '%Season%' THEN 'bad_duration' END,
           CASE WHEN len(genres) = 0 THEN 'no_genre' END
       ) AS reasons
FROM catalog_rows
WHERE reasons != ''
