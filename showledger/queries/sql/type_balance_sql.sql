SELECT count(*) FILTER (type = 'Movie') AS movies,
       count(*) FILTER (type = 'TV Show') AS tv_shows,
       count(*) FILTER (is_show IS NOT TRUE) AS other_rows,
       100 * movies / nullif(movies + tv_shows, 0) AS movie_pct,
       movies / nullif(tv_shows, 0) AS movies_per_show
FROM catalog_rows
