SELECT make_timestamp(epoch_us(coalesce(changed_at, received_at)))::DATE AS change_day,
       count(*) AS deliveries,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000)
           AS late_updates,
       count(DISTINCT update_id) FILTER (withdrawn) AS withdrawals,
       count(DISTINCT update_id) FILTER (NOT withdrawn AND director IS NULL) AS missing_director,
       count(DISTINCT update_id) FILTER (NOT withdrawn AND cast_members IS NULL) AS missing_cast,
       count(DISTINCT update_id) FILTER (NOT withdrawn AND country IS NULL) AS missing_country,
       count(DISTINCT update_id) FILTER (NOT withdrawn AND duration IS NULL) AS missing_duration
FROM clean_updates
GROUP BY change_day
