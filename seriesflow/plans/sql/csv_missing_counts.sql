WITH names AS (
    SELECT unnest(['date_time', 'holiday', 'temp', 'rain_1h', 'snow_1h', 'clouds_all', 'weather_main',
                   'weather_description', 'traffic_volume']) AS column_name
), cells AS (
    SELECT column_name, n, fields[list_position(header, column_name)] AS text
    FROM names LEFT JOIN (SELECT * FROM {{split_csv_lines}} WHERE n > 1 AND fits) ON true
)
SELECT column_name, count(n) AS line_count, count(n) - count(text) AS absent_count,
       count(*) FILTER (text IN ('', 'None', 'NaN', 'n/a')) AS missing_count,
       count(text) - missing_count AS filled_count
FROM cells GROUP BY column_name
