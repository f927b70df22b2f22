WITH kept AS (SELECT * FROM export_rows WHERE is_show),
dated AS (SELECT * FROM kept WHERE year_added IS NOT NULL)
SELECT 'raw' AS dataset, count(*) AS row_count FROM export_rows
UNION ALL SELECT 'curated', count(*) FROM kept
UNION ALL SELECT 'title_genres', count(*) FROM (SELECT unnest(genres) FROM kept)
UNION ALL SELECT 'title_countries', count(*) FROM (SELECT unnest(countries) FROM kept)
UNION ALL SELECT 'yearly_genres', count(*)
          FROM (SELECT DISTINCT year_added, unnest(genres) FROM dated)
UNION ALL SELECT 'yearly_countries', count(*)
          FROM (SELECT DISTINCT year_added, unnest(countries) FROM dated)
UNION ALL SELECT 'yearly_durations', count(*) FROM (SELECT DISTINCT year_added, type FROM dated)
UNION ALL SELECT 'documents', count(DISTINCT show_id) FROM kept
