SELECT show_id, generate_subscripts(pieces, 1)::INT AS genre_no, unnest(pieces) AS genre,
       len(pieces)::INT AS k, 1 / len(pieces) AS weight
FROM shows
