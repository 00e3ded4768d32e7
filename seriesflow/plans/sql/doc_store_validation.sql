WITH judged AS (
    SELECT payload_id, CASE WHEN corrupt THEN 'not_object' ELSE concat_ws(',',
        if(json_exists(j, 'clouds_pct') AND clouds_pct IS NULL, 'clouds_pct', NULL),
        if(date_time IS NULL, 'date_time', NULL),
        if(json_exists(j, 'holiday') AND holiday IS NULL, 'holiday', NULL),
        if(json_exists(j, 'is_holiday') AND is_holiday IS NULL, 'is_holiday', NULL),
        if(json_exists(j, 'rain_1h_mm') AND rain_1h_mm IS NULL, 'rain_1h_mm', NULL),
        if(json_exists(j, 'snow_1h_mm') AND snow_1h_mm IS NULL, 'snow_1h_mm', NULL),
        if(json_exists(j, 'temp_celsius') AND temp_celsius IS NULL, 'temp_celsius', NULL),
        if(temp_kelvin IS NULL, 'temp_kelvin', NULL),
        if(json_type(j, 'time_features') <> 'OBJECT'
           OR len(list_intersect(json_keys(j, 'time_features'),
                                 ['year', 'month', 'day', 'hour', 'day_of_week', 'is_weekend']))
              > list_count([year, month, day, hour, day_of_week, is_weekend::INT]),
           'time_features', NULL),
        if(traffic_volume IS NULL, 'traffic_volume', NULL),
        if(weather_main IS NULL OR weather_description IS NULL, 'weather', NULL)) END AS reasons
    FROM {{scanned_payloads}}
)
SELECT payload_id, reasons = '' AS valid, reasons FROM judged
