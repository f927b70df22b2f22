SELECT country,
       count(*) FILTER (type = 'Movie') AS movies,
       count(*) FILTER (type = 'TV Show') AS tv_shows,
       count(*) AS total_titles
FROM country_pieces
WHERE origin = 'catalog'
GROUP BY country
