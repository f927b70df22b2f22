SELECT show_id, type, title, director, cast_members, coalesce(country, 'Unknown') AS country,
       date_added, release_year, rating, duration_filled AS duration, listed_in, description,
       added_date, filled_num AS duration_num
FROM filled
WHERE population = 'shows'
