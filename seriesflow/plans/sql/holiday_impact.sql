SELECT (coalesce(holiday, 'None') <> 'None')::INT AS is_holiday,
       if(is_holiday = 1, 'Holiday', 'Normal Day') AS day_type, avg(traffic_volume) AS mean_volume,
       count(traffic_volume) AS volume_count
FROM observations GROUP BY 1
