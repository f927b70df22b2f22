SELECT * EXCLUDE (origin, rank) FROM genre_shares WHERE origin = 'catalog'
