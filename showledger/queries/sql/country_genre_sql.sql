WITH kept AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, genres, countries FROM shows WHERE len(genres) > 0
),
by_genre AS (SELECT row_no, unnest(genres) AS genre FROM kept),
by_country AS (SELECT row_no, unnest(countries) AS country FROM kept)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY titles DESC, genre))::INT AS rank,
       genre, titles, titles / country_rows AS share,
       share / (genre_rows / (SELECT count(*) FROM kept)) AS lift
FROM (
    SELECT country, genre, count(*) AS titles FROM by_country JOIN by_genre USING (row_no) GROUP BY ALL
)
JOIN (SELECT country, count(*) AS country_rows FROM by_country GROUP BY ALL) USING (country)
JOIN (SELECT genre, count(*) AS genre_rows FROM by_genre GROUP BY ALL) USING (genre)
QUALIFY rank <= 5
