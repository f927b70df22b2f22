WITH changes AS (
    SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS day
    FROM clean_updates WHERE show_id IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS as_of FROM changes
),
versions AS (
    SELECT show_id, type, rating, withdrawn, day, changed_at, update_id FROM changes
    UNION ALL
    SELECT show_id, type, rating, false, NULL, NULL, NULL
    FROM (SELECT DISTINCT ON (show_id) * FROM clean_titles ORDER BY ALL NULLS LAST)
    WHERE show_id IS NOT NULL
),
held AS (
    SELECT * FROM days JOIN versions ON day IS NULL OR day <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, show_id ORDER BY changed_at DESC NULLS LAST, update_id DESC NULLS LAST
    ) = 1
)
SELECT *, 100 * titles / sum(titles) OVER (PARTITION BY as_of) AS pct
FROM (
    SELECT as_of, type, coalesce(bucket, 'unmapped') AS bucket, count(*) AS titles
    FROM held LEFT JOIN rating_buckets USING (rating)
    WHERE type IN ('Movie', 'TV Show') AND NOT withdrawn
    GROUP BY ALL
)
