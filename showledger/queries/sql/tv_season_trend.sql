SELECT year_added, genre, count(DISTINCT show_id) AS titles,
       ((20 * sum(filled_num) + count(*)) // (2 * count(*))) / 10 AS mean_seasons,
       quantile_disc(filled_num, 0.5) AS median_seasons
FROM (SELECT *, unnest(pieces) AS genre FROM filled WHERE population = 'dated')
WHERE type = 'TV Show' AND filled_num IS NOT NULL
GROUP BY year_added, genre
