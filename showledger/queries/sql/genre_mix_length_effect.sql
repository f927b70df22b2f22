WITH shares AS (
    SELECT type, year_added, filled_num AS length, unnest(genres) AS genre, 1 / len(genres) AS weight
    FROM filled
    WHERE population = 'dated' AND filled_num IS NOT NULL
),
norms AS (SELECT type, genre, sum(length * weight) / sum(weight) AS norm FROM shares GROUP BY ALL)
SELECT type, year_added, round(sum(weight))::BIGINT AS titles,
       sum(length * weight) / titles AS mean_duration,
       sum(norm * weight) / titles AS mix_duration,
       mean_duration / nullif(mix_duration, 0) AS within_ratio
FROM shares JOIN norms USING (type, genre)
GROUP BY type, year_added
