WITH counts AS (
    SELECT count(*) AS row_count,
           [count(obs_id), count(station_id), count(date_time), count(holiday),
            count(nullif(temp, 'NaN')), count(nullif(rain_1h, 'NaN')), count(nullif(snow_1h, 'NaN')),
            count(clouds_all), count(weather_main), count(weather_description),
            count(traffic_volume)] AS filled
    FROM observations
)
SELECT unnest(['obs_id', 'station_id', 'date_time', 'holiday', 'temp', 'rain_1h', 'snow_1h',
               'clouds_all', 'weather_main', 'weather_description', 'traffic_volume']) AS column_name,
       generate_subscripts(filled, 1)::INT AS position,
       unnest(['bigint', 'bigint', 'timestamp_ntz', 'string', 'double', 'double', 'double', 'int',
               'string', 'string', 'int']) AS data_type,
       row_count, row_count - unnest(filled) AS missing_count, unnest(filled) AS filled_count
FROM counts
