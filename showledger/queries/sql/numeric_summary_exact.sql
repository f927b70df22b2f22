SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS sd,
       min(value) AS min, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.5) AS median,
       quantile_disc(value, 0.75) AS q3, max(value) AS max, q3 - q1 AS iqr,
       q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
FROM (SELECT unnest(['l_quantity', 'l_extendedprice', 'l_discount', 'l_tax']) AS feature)
LEFT JOIN (
    SELECT feature, value
    FROM lineitem UNPIVOT (value FOR feature IN (l_quantity, l_extendedprice, l_discount, l_tax))
    WHERE isfinite(value)
) USING (feature)
GROUP BY feature
