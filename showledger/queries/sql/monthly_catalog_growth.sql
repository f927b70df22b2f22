WITH firsts AS (
    SELECT show_id, type, date_trunc('month', min(added_date))::DATE AS month_start
    FROM dated_shows
    WHERE show_id IS NOT NULL
    GROUP BY show_id, type
),
calendar AS (
    SELECT unnest(['Movie', 'TV Show']) AS type, month_start
    FROM (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                   AS month_start
        FROM firsts
    )
)
SELECT type, month_start, count(show_id) AS added,
       (sum(added) OVER (PARTITION BY type ORDER BY month_start ROWS 11 PRECEDING))::BIGINT
           AS added_12m,
       (sum(added) OVER (PARTITION BY type ORDER BY month_start))::BIGINT AS catalog_size
FROM calendar LEFT JOIN firsts USING (type, month_start)
GROUP BY type, month_start
