SELECT * EXCLUDE origin FROM feature_summaries WHERE origin = 'catalog'
