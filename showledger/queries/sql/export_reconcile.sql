WITH differing AS (
    (FROM clean_titles EXCEPT FROM clean_export) UNION ALL (FROM clean_export EXCEPT FROM clean_titles)
)
SELECT show_id,
       CASE
           WHEN e.n IS NULL THEN 'only_catalog'
           WHEN c.n IS NULL THEN 'only_export'
           WHEN show_id IN (SELECT show_id FROM differing) THEN 'changed'
           ELSE 'same'
       END AS status,
       coalesce(c.n, 0) AS catalog_rows,
       coalesce(e.n, 0) AS export_rows
FROM (SELECT show_id, count(*) AS n FROM clean_titles GROUP BY show_id) c
FULL JOIN (SELECT show_id, count(*) AS n FROM clean_export GROUP BY show_id) e USING (show_id)
WHERE show_id IS NOT NULL
