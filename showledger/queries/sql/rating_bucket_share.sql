SELECT bucket, count(title_row) AS titles,
       100 * count(title_row) / (SELECT greatest(count(*), 1) FROM clean_titles) AS pct
FROM (SELECT bucket FROM rating_buckets UNION SELECT 'unmapped')
LEFT JOIN (
    SELECT coalesce(bucket, 'unmapped') AS bucket, 1 AS title_row
    FROM clean_titles LEFT JOIN rating_buckets USING (rating)
) USING (bucket)
GROUP BY bucket
