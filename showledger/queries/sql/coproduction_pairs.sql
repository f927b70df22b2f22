WITH credits AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY country) AS total
    FROM (
        SELECT row_no, unnest(countries) AS country
        FROM (SELECT row_number() OVER () AS row_no, countries FROM shows)
    )
    WHERE country != 'Unknown'
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS titles,
       count(*) / (a.total + b.total - count(*)) AS overlap
FROM credits a JOIN credits b ON a.row_no = b.row_no AND a.country < b.country
GROUP BY a.country, b.country, a.total, b.total
