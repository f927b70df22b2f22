SELECT type, coalesce(bucket, 'unmapped') AS bucket, count(*) AS titles
FROM winning_updates LEFT JOIN rating_buckets USING (rating)
WHERE type IN ('Movie', 'TV Show') AND NOT withdrawn
GROUP BY ALL
