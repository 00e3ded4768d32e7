SELECT station_id, date_time::DATE AS day, count(*) AS reading_count,
       avg(traffic_volume) AS mean_volume, min(traffic_volume) AS min_volume,
       max(traffic_volume) AS max_volume, bool_or(coalesce(holiday, 'None') <> 'None') AS is_holiday
FROM observations WHERE date_time IS NOT NULL AND traffic_volume IS NOT NULL GROUP BY 1, 2
