-- Every staged row once, with the first constraint that it breaks.
SELECT DISTINCT * REPLACE (coalesce(rain_1h, 0) AS rain_1h, coalesce(snow_1h, 0) AS snow_1h),
       CASE WHEN record_id IS NULL OR station_id IS NULL OR date_time IS NULL OR holiday_id IS NULL
              OR weather_id IS NULL OR temp IS NULL OR clouds_all IS NULL OR traffic_volume IS NULL
            THEN 'missing_value'
            WHEN clouds_all NOT BETWEEN -128 AND 127
              OR NOT isfinite(temp) OR NOT isfinite(rain_1h) OR NOT isfinite(snow_1h)
            THEN 'bad_value'
            WHEN holiday_id NOT IN (SELECT holiday_id FROM holidays)
              OR weather_id NOT IN (SELECT weather_id FROM weather_conditions)
            THEN 'unknown_reference' END AS fault
FROM staged_records
