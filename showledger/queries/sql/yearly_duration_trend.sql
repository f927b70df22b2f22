SELECT type, year_added, count(DISTINCT show_id) AS titles,
       ((20 * sum(filled_num) + count(*)) // (2 * count(*))) / 10 AS mean_duration,
       quantile_disc(filled_num, 0.5) AS median_duration
FROM filled
WHERE population = 'dated' AND filled_num IS NOT NULL
GROUP BY type, year_added
