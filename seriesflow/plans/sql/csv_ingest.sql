SELECT file_id, station_id, date_time, holiday, temp, rain_1h, snow_1h, clouds_all, weather_main,
       weather_description, traffic_volume
FROM {{checked_csv_lines}} WHERE reasons = ''
