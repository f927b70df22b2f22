WITH credits AS MATERIALIZED (
    SELECT row_no, unnest(countries) AS country, len(countries) AS k
    FROM (SELECT row_number() OVER () AS row_no, countries FROM shows)
),
ranked AS (
    SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS rank,
           count(*) AS total_titles, count(*) FILTER (k = 1) AS sole_titles,
           sum(1 / k) AS weighted_titles
    FROM credits
    GROUP BY country
),
best AS (SELECT min(rank) AS best_rank FROM credits JOIN ranked USING (country) GROUP BY row_no)
SELECT *, (SELECT avg((best_rank <= rank)::INT) FROM best) AS coverage
FROM ranked
