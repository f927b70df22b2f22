-- The views that the statements share.
WITH
csv_records AS (
    SELECT file_id, record_no - 1 AS record_no,
           [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (
            SELECT file_id,
                   regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM title_files
        )
    )
    WHERE record_no > 1
),
raw_export AS (
    SELECT file_id, fields[1] AS show_id, fields[2] AS type, fields[3] AS title,
           fields[4] AS director, fields[5] AS cast_members, fields[6] AS country,
           fields[7] AS date_added,
           try_cast(regexp_extract(fields[8], '^[+-]?[0-9]+$') AS INT) AS release_year,
           fields[9] AS rating, fields[10] AS duration, fields[11] AS listed_in,
           fields[12] AS description
    FROM csv_records
),
clean_titles AS (
    SELECT show_id, type, title, director, cast_members, country, date_added, release_year,
           rating, duration, listed_in, description
    FROM (SELECT release_year, nullif(trim(COLUMNS(* EXCLUDE release_year), ' '), '') FROM titles)
),
clean_export AS (
    SELECT show_id, type, title, director, cast_members, country, date_added, release_year,
           rating, duration, listed_in, description
    FROM (
        SELECT release_year, nullif(trim(COLUMNS(* EXCLUDE (file_id, release_year)), ' '), '')
        FROM raw_export
    )
),
clean_updates AS (
    SELECT update_id, changed_at, received_at, withdrawn IS TRUE AS withdrawn, release_year,
           nullif(trim(
               COLUMNS(* EXCLUDE (update_id, changed_at, received_at, withdrawn, release_year)), ' '
           ), '')
    FROM title_updates
),
winning_updates AS (
    SELECT show_id, type, title, director, cast_members, country, date_added, release_year,
           rating, duration, listed_in, description, update_id, withdrawn
    FROM clean_updates
    WHERE show_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY show_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
),
-- Rows of every origin, with all that can be read from a row alone.
parsed AS NOT MATERIALIZED (
    SELECT *,
           type IN ('Movie', 'TV Show') AS is_show,
           try_cast(regexp_extract(duration, '[0-9]+') AS INT) AS duration_num,
           regexp_split_to_array(listed_in, '[[:space:]]*,[[:space:]]*') AS pieces,
           coalesce(list_distinct([nullif(trim(x, ' '), '') FOR x IN split(listed_in, ',')]), [])
               AS genres,
           coalesce(list_distinct([nullif(trim(x, ' '), '') FOR x IN split(country, ',')]), [])
               AS named_countries,
           if(len(named_countries) = 0, ['Unknown'], named_countries) AS countries,
           [
               try_strptime(regexp_extract(date_added, '^[A-Za-z]+ \d\d?, \d{4}$'), '%B %d, %Y'),
               try_strptime(regexp_extract(date_added, '^[A-Za-z]+ \d\d?, \d{4}$'), '%b %d, %Y'),
               try_strptime(regexp_extract(date_added, '^(\d\d?-[A-Za-z]+-)\d\d$', 1)
                            || '20' || right(date_added, 2), '%d-%b-%Y'),
               try_strptime(regexp_extract(date_added, '^\d\d?-[A-Za-z]+-\d{4}$'), '%d-%b-%Y'),
               try_strptime(regexp_extract(date_added, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')
           ] AS readings,
           list_position([year(x) > 0 FOR x IN readings], true)::INT AS format_no,
           readings[format_no]::DATE AS added_date,
           year(added_date)::INT AS year_added
    FROM (
        SELECT *, 'catalog' AS origin FROM clean_titles
        UNION ALL SELECT *, 'export' FROM clean_export
        UNION ALL SELECT * EXCLUDE (update_id, withdrawn), 'update' FROM winning_updates
                  WHERE NOT withdrawn
    )
),
catalog_rows AS (SELECT * FROM parsed WHERE origin = 'catalog'),
export_rows AS (SELECT * FROM parsed WHERE origin = 'export'),
shows AS (SELECT * FROM catalog_rows WHERE is_show),
dated_shows AS (SELECT * FROM shows WHERE year_added IS NOT NULL),
-- Shows with their duration filled from the mode of their own population.
filled AS NOT MATERIALIZED (
    SELECT *,
           first(duration) OVER (
               PARTITION BY population, type ORDER BY support DESC, duration NULLS LAST
           ) AS mode_duration,
           coalesce(duration, mode_duration) AS duration_filled,
           try_cast(regexp_extract(duration_filled, '[0-9]+') AS INT) AS filled_num,
           if(regexp_matches(duration_filled, 'min|Season'), filled_num, NULL) AS guarded_num
    FROM (
        SELECT *, count(duration) OVER (PARTITION BY population, type, duration) AS support
        FROM (
            SELECT *, 'shows' AS population FROM shows
            UNION ALL SELECT *, 'dated' FROM dated_shows
            UNION ALL SELECT *, 'export' FROM export_rows WHERE is_show
        )
    )
),
typical_lengths AS NOT MATERIALIZED (
    SELECT population, caption AS type,
           coalesce(((200 * sum(guarded_num) + count(guarded_num))
                     // (2 * count(guarded_num)) + 50) // 100, 0)::INT AS mean,
           coalesce(quantile_disc(guarded_num, 0.5), 0) AS median,
           unit
    FROM (
        SELECT *, unnest(['shows', 'export']) AS population
        FROM (VALUES ('Movie', 'Movies', 'minutes'), ('TV Show', 'TV Shows', 'seasons'))
            AS kinds (type, caption, unit)
    )
    LEFT JOIN filled USING (population, type)
    GROUP BY population, caption, unit
),
features AS NOT MATERIALIZED (
    SELECT origin, show_id,
           unnest(['release_year', 'movie_duration_minutes', 'tv_seasons']) AS feature,
           unnest([release_year, if(type = 'Movie', duration_num, NULL),
                   if(type = 'TV Show', duration_num, NULL)])::DOUBLE AS value
    FROM parsed
),
feature_summaries AS NOT MATERIALIZED (
    SELECT origin, feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS sd,
           min(value) AS min, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.5) AS median,
           quantile_disc(value, 0.75) AS q3, max(value) AS max, q3 - q1 AS iqr,
           q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
    FROM (
        SELECT *, unnest(['catalog', 'export']) AS origin
        FROM (SELECT unnest(['release_year', 'movie_duration_minutes', 'tv_seasons']) AS feature)
    )
    LEFT JOIN features USING (origin, feature)
    GROUP BY origin, feature
),
-- Weights are whole multiples of one over lcm(1..40), which makes their rounding exact.
genre_shares AS NOT MATERIALIZED (
    SELECT origin, year_added, genre, thousandths / 1000 AS approx_title_count, titles_in_year,
           ((20 * thousandths + titles_in_year) // (2 * titles_in_year)) / 10000 AS share,
           row_number() OVER (
               PARTITION BY origin, year_added ORDER BY thousandths DESC, genre
           )::INT AS rank
    FROM (
        SELECT origin, year_added, genre,
               (2000 * sum(whole // k) + whole) // (2 * whole) AS thousandths
        FROM (
            SELECT origin, year_added, unnest(pieces) AS genre, len(pieces) AS k,
                   5342931457063200::HUGEINT AS whole
            FROM parsed WHERE is_show
        )
        GROUP BY origin, year_added, genre, whole
    )
    JOIN (
        SELECT origin, year_added, count(DISTINCT [show_id]) AS titles_in_year
        FROM parsed WHERE is_show GROUP BY ALL
    ) USING (origin, year_added)
),
genre_fractions AS (
    SELECT year_added, genre, sum(weight) / sum(sum(weight)) OVER (PARTITION BY year_added) AS p
    FROM (SELECT year_added, unnest(genres) AS genre, 1 / len(genres) AS weight FROM dated_shows)
    GROUP BY year_added, genre
),
country_pieces AS NOT MATERIALIZED (
    SELECT origin, type,
           unnest(regexp_split_to_array(coalesce(country, 'Unknown'), ',[[:space:]]*')) AS country
    FROM parsed WHERE is_show
)
