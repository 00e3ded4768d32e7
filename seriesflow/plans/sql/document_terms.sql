-- The value of every model term, for all documents and again for each station's newest `recent` one.
SELECT f.*, term_id, model_name, feature_name, weight,
       CASE feature_name WHEN 'temp' THEN temp WHEN 'rain_1h' THEN rain_1h WHEN 'snow_1h' THEN snow_1h
            WHEN 'clouds_all' THEN clouds_all WHEN 'is_holiday' THEN is_holiday
            WHEN 'lag_1' THEN lag_1 WHEN 'lag_24' THEN lag_24 WHEN 'lag_168' THEN lag_168
            WHEN 'lag_720' THEN lag_720 WHEN 'ma_24' THEN ma_24 WHEN 'ma_168' THEN ma_168
            ELSE (feature_name IN ('intercept', 'holiday_' || holiday, 'weather_main_' || weather_main,
                                   'weather_description_' || weather_description))::INT END AS value
FROM {{document_features}} f, model_terms WHERE NOT recent OR position = history_rows - 1
