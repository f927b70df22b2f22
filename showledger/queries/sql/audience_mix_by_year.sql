SELECT year_added, type, count(*) AS titles,
       count(*) FILTER (bucket = 'kids_family') AS kids_family,
       count(*) FILTER (bucket = 'guided') AS guided,
       count(*) FILTER (bucket = 'mature') AS mature,
       count(*) FILTER (bucket = 'restricted') AS restricted,
       count(*) - kids_family - guided - mature - restricted AS unmapped,
       100 * mature / count(*) AS mature_pct
FROM dated_shows LEFT JOIN rating_buckets USING (rating)
GROUP BY year_added, type
