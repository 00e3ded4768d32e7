-- Every data line with its typed values and the reasons, if any, to reject it.
WITH texts AS (
    SELECT file_id, station_id, n, line, fits,
           nullif(fields[list_position(header, 'date_time')], '') AS date_time,
           coalesce(nullif(fields[list_position(header, 'holiday')], ''), 'None') AS holiday,
           nullif(fields[list_position(header, 'temp')], '') AS temp,
           coalesce(nullif(fields[list_position(header, 'rain_1h')], ''), '0') AS rain_1h,
           coalesce(nullif(fields[list_position(header, 'snow_1h')], ''), '0') AS snow_1h,
           nullif(fields[list_position(header, 'clouds_all')], '') AS clouds_all,
           nullif(fields[list_position(header, 'weather_main')], '') AS weather_main,
           nullif(fields[list_position(header, 'weather_description')], '') AS weather_description,
           nullif(fields[list_position(header, 'traffic_volume')], '') AS traffic_volume
    FROM {{split_csv_lines}} WHERE n > 1
), typed AS (
    SELECT file_id, station_id, n, line, fits,
           CASE WHEN regexp_full_match(date_time, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?')
                 AND date_time NOT LIKE '%-0000 %'
                THEN try_strptime(date_time, '%d-%m-%Y %H:%M') END AS date_time,
           CASE WHEN length(holiday) <= 100 THEN holiday END AS holiday,
           list_transform([temp, rain_1h, snow_1h], lambda x:
               CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END) AS floats,
           CASE WHEN regexp_full_match(clouds_all, '[+-]?\d+')
                THEN try_cast(clouds_all AS TINYINT)::INT END AS clouds_all,
           CASE WHEN length(weather_main) <= 50 THEN weather_main END AS weather_main,
           CASE WHEN length(weather_description) <= 100 THEN weather_description END
               AS weather_description,
           CASE WHEN regexp_full_match(traffic_volume, '[+-]?\d+')
                THEN try_cast(traffic_volume AS INT) END AS traffic_volume
    FROM texts
)
SELECT * EXCLUDE (floats), floats[1] AS temp, floats[2] AS rain_1h, floats[3] AS snow_1h,
       CASE WHEN NOT fits THEN 'field_count' ELSE concat_ws(',',
           if(clouds_all IS NULL, 'clouds_all', NULL), if(date_time IS NULL, 'date_time', NULL),
           if(holiday IS NULL, 'holiday', NULL), if(floats[2] IS NULL, 'rain_1h', NULL),
           if(floats[3] IS NULL, 'snow_1h', NULL), if(floats[1] IS NULL, 'temp', NULL),
           if(traffic_volume IS NULL, 'traffic_volume', NULL),
           if(weather_description IS NULL, 'weather_description', NULL),
           if(weather_main IS NULL, 'weather_main', NULL)) END AS reasons
FROM typed
