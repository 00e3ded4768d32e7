WITH scored AS (
    SELECT model_name, abs(label - sum(weight * CASE feature_name
               WHEN 'temp' THEN temp WHEN 'rain_1h' THEN rain_1h WHEN 'snow_1h' THEN snow_1h
               WHEN 'clouds_all' THEN clouds_all WHEN 'is_holiday' THEN is_holiday
               WHEN 'lag_1' THEN lag_1 WHEN 'lag_24' THEN lag_24 WHEN 'lag_168' THEN lag_168
               WHEN 'lag_720' THEN lag_720 WHEN 'ma_24' THEN ma_24 WHEN 'ma_168' THEN ma_168
               WHEN 'intercept' THEN 1 WHEN holiday_indicator THEN 1
               WHEN weather_main_indicator THEN 1 WHEN weather_description_indicator THEN 1
               ELSE 0 END)) AS error
    FROM {{training_matrix}} JOIN {{chronological_split}} USING (obs_id), model_terms
    WHERE split = 'test' GROUP BY model_name, obs_id, label
)
SELECT model_name, count(*) AS test_rows, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
       (row_number() OVER (ORDER BY rmse, model_name))::INT AS position
FROM scored GROUP BY model_name
