WITH seen AS (
    SELECT t.*, d.station_id, d.date_time, d.time_features
    FROM {{document_timeline}} t JOIN traffic_docs d USING (doc_id) WHERE NOT deleted
)
SELECT request_id, outcome, doc_id, station_id, date_time, holiday, is_holiday, temp_kelvin, temp_celsius,
       rain_1h_mm, snow_1h_mm, clouds_pct, traffic_volume, weather.main AS weather_main,
       weather.description AS weather_description, time_features.*
FROM {{doc_request_outcomes}} LEFT JOIN seen USING (request_id) WHERE verb = 'GET'
