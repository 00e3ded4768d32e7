SELECT record_id, 'fac70000' || lower(lpad(hex(record_id), 16, '0')) AS doc_id, station_id, date_time,
       holiday_name AS holiday, holiday_name <> 'None' AS is_holiday, temp AS temp_kelvin,
       round(temp - 273.15, 2) AS temp_celsius, rain_1h AS rain_1h_mm, snow_1h AS snow_1h_mm,
       clouds_all AS clouds_pct, traffic_volume, weather_main, weather_description,
       year(date_time)::INT AS year, month(date_time)::INT AS month, day(date_time)::INT AS day,
       hour(date_time)::INT AS hour, isodow(date_time)::INT - 1 AS day_of_week,
       isodow(date_time) > 5 AS is_weekend
FROM {{star_join}}
