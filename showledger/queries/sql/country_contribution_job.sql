SELECT country, coalesce(type, 'All') AS type, count(*) AS total_titles
FROM country_pieces
WHERE origin = 'export'
GROUP BY country, ROLLUP (type)
