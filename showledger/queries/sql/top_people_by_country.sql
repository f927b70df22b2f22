WITH lists AS (
    SELECT show_id, unnest(countries) AS country, director, cast_members AS "cast"
    FROM shows
    WHERE show_id IS NOT NULL
),
credits AS (
    SELECT DISTINCT show_id, country, credit, trim(unnest(split(names, ',')), ' ') AS person
    FROM lists UNPIVOT (names FOR credit IN (director, "cast"))
)
SELECT country, credit,
       (row_number() OVER (PARTITION BY country, credit ORDER BY count(*) DESC, person))::INT AS rank,
       person, count(*) AS titles
FROM credits
WHERE person != ''
GROUP BY country, credit, person
QUALIFY rank <= 10
