WITH modes AS (
    SELECT director, country AS commonest, count(*) AS n
    FROM shows
    WHERE country IS NOT NULL
    GROUP BY director, country
    QUALIFY row_number() OVER (PARTITION BY director ORDER BY n DESC, country) = 1
)
SELECT show_id, director, coalesce(commonest, 'Unknown') AS country_filled, coalesce(n, 0) AS support
FROM shows LEFT JOIN modes USING (director)
WHERE country IS NULL
