SELECT type, year_added, count(*) AS titles,
       count(*) FILTER (lag IN (0, 1)) AS fresh_titles,
       count(*) FILTER (lag < 0) AS negative_lags,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(9 * count(*) + 9) // 10] AS p90_lag
FROM (SELECT type, year_added, year_added::BIGINT - release_year AS lag FROM dated_shows)
WHERE lag IS NOT NULL
GROUP BY type, year_added
