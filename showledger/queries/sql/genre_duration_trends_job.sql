SELECT year_added, rank, genre, approx_title_count, share
FROM genre_shares
WHERE origin = 'export' AND rank <= 10
