SELECT show_id, type, duration, duration_filled,
       duration IS NULL AND duration_filled IS NOT NULL AS imputed
FROM filled
WHERE population = 'shows'
