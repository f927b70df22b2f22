SELECT rating, count(*) AS count
FROM clean_titles
GROUP BY rating
ORDER BY count DESC, rating NULLS LAST
LIMIT 10
