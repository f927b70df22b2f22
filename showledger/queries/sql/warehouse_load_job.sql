SELECT type, year_added,
       count(*) AS title_rows,
       coalesce(sum(filled_num), 0)::BIGINT AS duration_sum,
       sum(len(genres))::BIGINT AS genre_rows,
       (count(*) FILTER (len(genres) > 0))::DOUBLE AS genre_weight,
       sum(len(countries))::BIGINT AS country_rows
FROM filled
WHERE population = 'shows'
GROUP BY type, year_added
