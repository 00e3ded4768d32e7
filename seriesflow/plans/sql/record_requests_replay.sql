WITH calls AS {{checked_record_requests}}, patches AS (
    SELECT record_id, arg_max(COLUMNS('_1h|holiday|weather|temp|clouds|volume'), request_id)
    FROM calls WHERE good AND verb = 'PUT' GROUP BY record_id
)
SELECT record_id, station_id, date_time, coalesce(p.holiday_id, r.holiday_id) AS holiday_id,
       coalesce(p.weather_id, r.weather_id) AS weather_id, coalesce(p.temp, r.temp) AS temp,
       coalesce(p.rain_1h, r.rain_1h) AS rain_1h, coalesce(p.snow_1h, r.snow_1h) AS snow_1h,
       coalesce(p.clouds_all, r.clouds_all) AS clouds_all,
       coalesce(p.traffic_volume, r.traffic_volume) AS traffic_volume
FROM traffic_records r LEFT JOIN patches p USING (record_id)
ANTI JOIN (SELECT record_id FROM calls WHERE verb = 'DELETE') USING (record_id)
UNION ALL
SELECT new_id, station_id, date_time, holiday_id, weather_id, temp, coalesce(rain_1h, 0),
       coalesce(snow_1h, 0), clouds_all, traffic_volume
FROM calls WHERE new_id IS NOT NULL
