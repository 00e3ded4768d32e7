SELECT 'hour' AS report, hour_of_day::VARCHAR AS label, NULL::VARCHAR AS detail, avg_traffic,
       NULL::INT AS min_traffic, NULL::INT AS max_traffic, total_records AS record_count
FROM {{avg_by_hour}}
UNION ALL
SELECT 'holiday', holiday_name, NULL, avg_traffic, min_traffic, max_traffic, record_count
FROM {{stats_by_holiday}}
UNION ALL
SELECT 'weather', weather_main, weather_description, avg_traffic, NULL, NULL, observations
FROM {{avg_by_weather}}
