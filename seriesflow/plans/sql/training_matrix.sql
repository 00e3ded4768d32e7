WITH ones AS {{one_hot_encode}}, indicators AS (
    SELECT obs_id, min(feature_name) FILTER (feature_name ^@ 'holiday_') AS holiday_indicator,
           min(feature_name) FILTER (feature_name ^@ 'weather_main_') AS weather_main_indicator,
           min(feature_name) FILTER (feature_name ^@ 'weather_description_')
               AS weather_description_indicator
    FROM ones GROUP BY obs_id
)
SELECT obs_id, station_id, date_time, traffic_volume AS label, temp, rain_1h, snow_1h, clouds_all,
       (coalesce(holiday, 'None') <> 'None')::INT AS is_holiday, lag_1, lag_24, lag_168, lag_720,
       ma_24, ma_168, holiday_indicator, weather_main_indicator, weather_description_indicator,
       11 + (SELECT count(DISTINCT feature_name) FROM ones)::INT AS feature_count
FROM {{observation_history}} LEFT JOIN indicators USING (obs_id)
WHERE isfinite(temp) AND isfinite(rain_1h) AND isfinite(snow_1h)
  AND list_count([traffic_volume, clouds_all, lag_1, lag_24, lag_168, lag_720, ma_24, ma_168]) = 8
