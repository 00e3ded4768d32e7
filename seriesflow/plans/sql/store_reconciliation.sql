WITH records AS (
    SELECT station_id, date_time,
           arg_max((traffic_volume, temp, weather_main, weather_description), record_id) AS r
    FROM traffic_records LEFT JOIN weather_conditions USING (weather_id) GROUP BY 1, 2
), docs AS (
    SELECT station_id, date_time,
           arg_max((traffic_volume, temp_kelvin, weather.main, weather.description), doc_id) AS d
    FROM traffic_docs GROUP BY 1, 2
)
SELECT station_id, count(*) FILTER (r IS NOT DISTINCT FROM d) AS agreeing,
       count(*) FILTER (r IS DISTINCT FROM d AND r IS NOT NULL AND d IS NOT NULL) AS differing,
       count(*) FILTER (d IS NULL) AS only_in_records, count(*) FILTER (r IS NULL) AS only_in_docs
FROM records FULL JOIN docs USING (station_id, date_time) GROUP BY station_id
