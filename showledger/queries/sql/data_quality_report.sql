WITH kept AS (SELECT * FROM clean_titles WHERE type IN ('Movie', 'TV Show')),
nulls AS (SELECT count(*) AS n, count(*) - count(COLUMNS(*)) FROM kept)
SELECT column_name, null_count,
       coalesce(((20000 * null_count + n) // nullif(2 * n, 0)) / 100, 0) AS null_pct
FROM nulls UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE n)))
UNION ALL SELECT 'TOTAL_ROWS', n, NULL FROM nulls
UNION ALL SELECT 'EXACT_DUPLICATE_ROWS', n - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept)),
                 NULL FROM nulls
UNION ALL SELECT 'DUPLICATE_SHOW_ID', count(*) - count(DISTINCT [show_id]), NULL FROM kept
