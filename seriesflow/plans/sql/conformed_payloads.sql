-- Every payload as the intake reads it, and whether it is accepted.
WITH numbers AS (
    SELECT *, list_transform(
        [j->'temp_kelvin', j->'temp_celsius',
         if(json_exists(j, 'rain_1h_mm'), j->'rain_1h_mm', '0'::JSON),
         if(json_exists(j, 'snow_1h_mm'), j->'snow_1h_mm', '0'::JSON),
         j->'clouds_pct', j->'traffic_volume', j->'$.time_features.year',
         j->'$.time_features.month', j->'$.time_features.day', j->'$.time_features.hour',
         j->'$.time_features.day_of_week'],
        lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         OR regexp_full_match(v->>'$', '[+-]?(\d+\.?\d*|\.\d+)')
                       THEN try_cast(v->>'$' AS DOUBLE) END) AS d
    FROM {{scanned_payloads}}
), conformed AS (
    SELECT * REPLACE (if(json_exists(j, 'holiday'), holiday, 'None') AS holiday,
                      if(json_exists(j, 'is_holiday'), is_holiday, false) AS is_holiday),
           list_transform(d[5:], lambda x: CASE WHEN x = floor(x) THEN try_cast(x AS INT) END) AS i
    FROM numbers
)
SELECT payload_id, station_id, date_time, holiday, is_holiday, d[1] AS temp_kelvin,
       d[2] AS temp_celsius, d[3] AS rain_1h_mm, d[4] AS snow_1h_mm, i[1] AS clouds_pct,
       i[2] AS traffic_volume, weather_main, weather_description, i[3] AS year, i[4] AS month,
       i[5] AS day, i[6] AS hour, i[7] AS day_of_week, is_weekend,
       list_count(d) = 11 AND list_count(i) = 7 AND date_time IS NOT NULL AND holiday IS NOT NULL
           AND is_holiday IS NOT NULL AND weather_main IS NOT NULL
           AND weather_description IS NOT NULL AND is_weekend IS NOT NULL AS accepted
FROM conformed
