SELECT doc_id, station_id, position, date_time, holiday, weather_main, weather_description, temp,
       rain_1h, snow_1h, clouds_all, is_holiday, lag_1, lag_24, lag_168, lag_720, ma_24, ma_168
FROM {{document_features}} WHERE recent
