WITH chosen AS (
    SELECT *,
           list_transform([['temp_kelvin', 'temp'], ['rain_1h_mm', 'rain_1h'],
                           ['snow_1h_mm', 'snow_1h'], ['clouds_pct', 'clouds_all'],
                           ['traffic_volume'], ['$.weather.main', 'weather_main'],
                           ['$.weather.description', 'weather_description']],
               lambda paths: list_filter(paths, lambda path: json_exists(j, path))[1]) AS present
    FROM {{json_objects}} WHERE j IS NOT NULL
), typed AS (
    SELECT *,
           list_transform(present[:5], lambda path:
               CASE WHEN path IS NULL THEN 0
                    WHEN json_type(j, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(j->>path AS DOUBLE) END) AS d,
           list_transform(['date_time', 'holiday'] || present[6:], lambda path:
               CASE WHEN json_type(j, path) = 'VARCHAR' THEN j->>path END) AS s
    FROM chosen
)
SELECT payload_id, station_id, s[1] AS date_time_text, coalesce(nullif(s[2], ''), 'None') AS holiday,
       d[1] AS temp, d[2] AS rain_1h, d[3] AS snow_1h, d[4] AS clouds_all, d[5] AS traffic_volume,
       if(present[6] IS NULL, 'Clear', s[3]) AS weather_main,
       if(present[7] IS NULL, 'sky is clear', s[4]) AS weather_description
FROM typed
