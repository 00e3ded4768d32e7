WITH final AS (
    SELECT * FROM {{document_timeline}}
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY request_id DESC NULLS LAST) = 1
)
SELECT doc_id, station_id, date_time, f.holiday, f.is_holiday, f.temp_kelvin, f.temp_celsius,
       f.rain_1h_mm, f.snow_1h_mm, f.clouds_pct, f.traffic_volume, f.weather.main AS weather_main,
       f.weather.description AS weather_description, time_features.*
FROM final f JOIN traffic_docs USING (doc_id) WHERE NOT deleted
