SELECT year_added, count(*) AS genres, sum(p * p) AS concentration,
       exp(-sum(p * ln(p))) AS effective_genres, list_sum(max(p, 3)) AS top3_share
FROM genre_fractions
GROUP BY year_added
