SELECT show_id, duration, duration_num,
       CASE WHEN duration LIKE '%min%' THEN 'minutes' WHEN duration LIKE '%Season%' THEN 'seasons' END
           AS unit,
       if(unit IS NULL, NULL, duration_num) AS guarded_num
FROM catalog_rows
