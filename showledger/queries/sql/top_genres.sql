SELECT genre, count(*) AS count
FROM (SELECT unnest(pieces) AS genre FROM catalog_rows)
GROUP BY genre
ORDER BY count DESC, genre
LIMIT 20
