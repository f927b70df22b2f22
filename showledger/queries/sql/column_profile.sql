WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR,
           try_cast(regexp_extract(duration, '[0-9]+') AS INT)::VARCHAR AS duration_num
    FROM clean_titles
),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
),
names AS (
    SELECT unnest([
        'show_id', 'type', 'title', 'director', 'cast_members', 'country', 'date_added',
        'release_year', 'rating', 'duration', 'listed_in', 'description', 'duration_num'
    ]) AS column_name
)
SELECT column_name,
       if(column_name IN ('release_year', 'duration_num'), 'int', 'string') AS dtype,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(((20000 * null_count + sum(n)) // (2 * sum(n))) / 100, 0) AS null_pct,
       count(n) AS distinct_count,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
