WITH filled AS (SELECT * REPLACE (coalesce(holiday, 'None') AS holiday) FROM observations)
SELECT *, (holiday <> 'None')::INT AS is_holiday,
       if(holiday <> 'None', 'Holiday', 'Normal Day') AS day_type
FROM filled
WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(temp) OR isnan(rain_1h) OR isnan(snow_1h))
