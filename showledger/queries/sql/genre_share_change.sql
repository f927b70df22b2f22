WITH steps AS (
    SELECT year_added, lag(year_added) OVER (ORDER BY year_added) AS previous_year
    FROM (SELECT DISTINCT year_added FROM genre_fractions)
    QUALIFY previous_year IS NOT NULL
),
later AS (SELECT steps.*, genre, p FROM steps JOIN genre_fractions USING (year_added)),
earlier AS (
    SELECT steps.*, genre, p FROM steps JOIN genre_fractions f ON f.year_added = previous_year
)
SELECT year_added, genre, previous_year, coalesce(later.p, 0) AS share,
       coalesce(earlier.p, 0) AS previous_share, share / earlier.p AS growth
FROM later FULL JOIN earlier USING (year_added, previous_year, genre)
