WITH mentions AS (
    SELECT origin, column_name, unnest(if(len(labels) = 0, [NULL], labels)) AS label
    FROM (
        SELECT origin, unnest(['type', 'rating', 'country', 'listed_in']) AS column_name,
               unnest([[type], [rating], named_countries, genres]) AS labels
        FROM parsed
        WHERE origin != 'update'
    )
),
totals AS (
    SELECT column_name,
           nullif(count(*) FILTER (origin = 'catalog'), 0) AS in_catalog,
           nullif(count(*) FILTER (origin = 'export'), 0) AS in_export
    FROM mentions
    GROUP BY column_name
),
shares AS (
    SELECT column_name, label,
           count(*) FILTER (origin = 'catalog') / in_catalog AS catalog_share,
           count(*) FILTER (origin = 'export') / in_export AS export_share
    FROM mentions JOIN totals USING (column_name)
    GROUP BY column_name, label, in_catalog, in_export
)
SELECT *, sum(abs(export_share - catalog_share)) OVER (PARTITION BY column_name) / 2 AS distance
FROM shares
