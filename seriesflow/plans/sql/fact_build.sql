SELECT obs_id, station_id, date_time, holiday_id, weather_id, temp,
       coalesce(nullif(rain_1h, 'NaN'), 0) AS rain_1h, coalesce(nullif(snow_1h, 'NaN'), 0) AS snow_1h,
       clouds_all, traffic_volume
FROM observations
JOIN holidays ON holiday_name = coalesce(holiday, 'None')
JOIN weather_conditions USING (weather_main, weather_description)
WHERE date_time IS NOT NULL AND NOT isnan(temp) AND clouds_all IS NOT NULL
  AND traffic_volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY holiday_id, weather_id) = 1
