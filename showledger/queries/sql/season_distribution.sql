SELECT filled_num AS seasons, count(*) AS shows,
       100 * count(*) / sum(count(*)) OVER () AS pct,
       100 * sum(count(*)) OVER (ORDER BY filled_num DESC) / sum(count(*)) OVER () AS at_least_pct
FROM filled
WHERE population = 'shows' AND type = 'TV Show'
      AND duration_filled LIKE '%Season%' AND filled_num IS NOT NULL
GROUP BY filled_num
