SELECT year_added, country, count(*) AS total_titles, count(*) / year_rows AS share,
       (row_number() OVER (PARTITION BY year_added ORDER BY count(*) DESC, country))::INT AS rank
FROM (SELECT year_added, unnest(countries) AS country FROM dated_shows)
JOIN (SELECT year_added, count(*) AS year_rows FROM dated_shows GROUP BY ALL) USING (year_added)
GROUP BY year_added, country, year_rows
