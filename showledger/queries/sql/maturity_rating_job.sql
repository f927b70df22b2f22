SELECT rating, titles,
       100 * titles / (SELECT count(*) FROM clean_titles) AS pct,
       (row_number() OVER ranking)::INT AS rank,
       100 * sum(titles) OVER ranking / (SELECT count(*) FROM clean_titles) AS cumulative_pct
FROM (SELECT rating, count(*) AS titles FROM clean_titles GROUP BY rating)
WINDOW ranking AS (ORDER BY titles DESC, rating NULLS LAST)
