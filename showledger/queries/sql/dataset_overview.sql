SELECT 'titles' AS source, count(*) AS row_count, 13 AS column_count FROM titles
