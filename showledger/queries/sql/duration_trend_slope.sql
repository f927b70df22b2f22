SELECT type, genre, titles, mean_duration,
       sign(rise) * ((2000000 * abs(rise) + run) // (2 * run)) / 1000000 AS slope
FROM (
    SELECT type, genre, count(*) AS titles, avg(y) AS mean_duration,
           count(*) * sum(x * y) - sum(x) * sum(y) AS rise,
           count(*) * sum(x * x) - sum(x) * sum(x) AS run
    FROM (
        SELECT type, unnest(genres) AS genre, year_added::HUGEINT AS x, duration_num AS y
        FROM dated_shows
        WHERE duration_num IS NOT NULL
    )
    GROUP BY type, genre
    HAVING count(DISTINCT x) > 1
)
