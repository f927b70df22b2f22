SELECT file_id, file_name AS source, strlen(csv_text) AS byte_count, sha256(csv_text) AS sha256,
       coalesce(row_count, 0) AS row_count, coalesce(movies, 0) AS movies,
       coalesce(tv_shows, 0) AS tv_shows
FROM title_files
LEFT JOIN (
    SELECT file_id, count(*) AS row_count,
           count(*) FILTER (trim(type, ' ') = 'Movie') AS movies,
           count(*) FILTER (trim(type, ' ') = 'TV Show') AS tv_shows
    FROM raw_export GROUP BY file_id
) USING (file_id)
