WITH lists AS (
    SELECT column_name, len(split(cell, ',')) AS k,
           [trim(x, ' ') FOR x IN split(cell, ',') IF trim(x, ' ') != ''] AS items
    FROM clean_titles UNPIVOT (cell FOR column_name IN (director, cast_members, country, listed_in))
)
SELECT column_name,
       count(k) AS cells,
       coalesce(sum(k), 0)::BIGINT AS pieces,
       coalesce(sum(k - len(items)), 0)::BIGINT AS empty_pieces,
       coalesce(sum(len(items) - list_unique(items)::BIGINT), 0)::BIGINT AS repeated_pieces,
       list_unique(flatten(list(items)))::BIGINT AS distinct_values,
       coalesce(max(k), 0)::INT AS max_pieces
FROM (SELECT unnest(['director', 'cast_members', 'country', 'listed_in']) AS column_name)
LEFT JOIN lists USING (column_name)
GROUP BY column_name
