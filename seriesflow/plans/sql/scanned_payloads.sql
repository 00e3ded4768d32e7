-- Every payload with `j` and the members that have exactly their JSON type.
WITH members AS (
    SELECT *,
           list_transform([j->'date_time', j->'holiday', j->'$.weather.main',
                           j->'$.weather.description'],
               lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v->>'$' END) AS s,
           list_transform([j->'is_holiday', j->'$.time_features.is_weekend'],
               lambda v: CASE WHEN json_type(v) = 'BOOLEAN' THEN try_cast(v AS BOOLEAN) END) AS b,
           list_transform([j->'temp_kelvin', j->'temp_celsius', j->'rain_1h_mm', j->'snow_1h_mm'],
               lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                              THEN try_cast(v AS DOUBLE) END) AS d,
           list_transform([j->'clouds_pct', j->'traffic_volume', j->'$.time_features.year',
                           j->'$.time_features.month', j->'$.time_features.day',
                           j->'$.time_features.hour', j->'$.time_features.day_of_week'],
               lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT')
                              THEN try_cast(v AS INT) END) AS i
    FROM {{json_objects}}
)
SELECT j, payload_id, j IS NULL AS corrupt, station_id,
       CASE WHEN regexp_full_match(s[1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?') AND s[1] >= '0001'
            THEN try_strptime(left(s[1], 19), '%Y-%m-%dT%H:%M:%S') END AS date_time,
       s[2] AS holiday, b[1] AS is_holiday, d[1] AS temp_kelvin, d[2] AS temp_celsius,
       d[3] AS rain_1h_mm, d[4] AS snow_1h_mm, i[1] AS clouds_pct, i[2] AS traffic_volume,
       s[3] AS weather_main, s[4] AS weather_description, i[3] AS year, i[4] AS month, i[5] AS day,
       i[6] AS hour, i[7] AS day_of_week, b[2] AS is_weekend
FROM members
