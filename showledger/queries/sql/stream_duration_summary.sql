SELECT type, count(*) AS titles, mode_duration, count(duration_filled) - count(duration) AS filled,
       avg(guarded_num) AS mean_duration
FROM filled
WHERE population = 'shows'
GROUP BY type, mode_duration
