SELECT year_added, type, genre, country, count(DISTINCT show_id) AS titles
FROM (
    SELECT *, unnest(if(len(genres) = 0, ['Unknown'], genres)) AS genre
    FROM (SELECT show_id, year_added, type, genres, unnest(countries) AS country FROM dated_shows)
)
GROUP BY CUBE (year_added, type, genre, country)
HAVING count(show_id) > 0
