SELECT year_added, rank, genre, approx_title_count
FROM genre_shares
WHERE origin = 'catalog' AND rank <= 10
