SELECT feature, show_id, value::INT AS value, lower_bound, upper_bound
FROM features JOIN feature_summaries USING (origin, feature)
WHERE origin = 'catalog' AND (value < lower_bound OR value > upper_bound)
