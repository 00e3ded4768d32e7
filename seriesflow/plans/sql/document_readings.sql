-- The documents as flat readings without gaps.
SELECT doc_id, station_id, date_time, coalesce(nullif(holiday, ''), 'None') AS holiday,
       coalesce(weather.main, 'Clear') AS weather_main,
       coalesce(weather.description, 'sky is clear') AS weather_description,
       coalesce(nullif(temp_kelvin, 'NaN'), 0) AS temp,
       coalesce(nullif(rain_1h_mm, 'NaN'), 0) AS rain_1h,
       coalesce(nullif(snow_1h_mm, 'NaN'), 0) AS snow_1h, coalesce(clouds_pct, 0) AS clouds_all,
       (coalesce(nullif(holiday, ''), 'None') <> 'None')::INT AS is_holiday, traffic_volume
FROM traffic_docs
