SELECT (SELECT count(*) FROM clean_titles) AS total_rows,
       (SELECT count(*) - count(DISTINCT clean_titles) FROM clean_titles) AS duplicate_rows,
       min(mode_duration) FILTER (type = 'Movie') AS movie_mode,
       min(mode_duration) FILTER (type = 'TV Show') AS tv_mode,
       count(*) - count(duration) AS missing_before,
       count(*) - count(duration_filled) AS missing_after,
       count(duration_filled) - count(duration) AS filled
FROM filled
WHERE population = 'shows'
