SELECT record_id, row_number() OVER (ORDER BY date_time, record_id) AS position, station_id,
       date_time, traffic_volume, holiday_name, weather_main, temp, rain_1h, clouds_all
FROM {{star_join}} WHERE date_time BETWEEN '2012-10-02 00:00:00' AND '2012-10-02 23:59:59'
