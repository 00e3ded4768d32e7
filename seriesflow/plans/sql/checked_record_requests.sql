-- Every request once, with `good` if its values may be stored, and the id that a good POST gets.
WITH judged AS (
    SELECT DISTINCT *,
           NOT coalesce(clouds_all NOT BETWEEN -128 AND 127
               OR NOT isfinite(temp) OR NOT isfinite(rain_1h) OR NOT isfinite(snow_1h)
               OR holiday_id IS NOT NULL AND holiday_id NOT IN (SELECT holiday_id FROM holidays)
               OR weather_id IS NOT NULL
                  AND weather_id NOT IN (SELECT weather_id FROM weather_conditions)
               OR verb = 'POST' AND (station_id IS NULL OR date_time IS NULL OR holiday_id IS NULL
                   OR weather_id IS NULL OR temp IS NULL OR clouds_all IS NULL
                   OR traffic_volume IS NULL), false) AS good
    FROM record_requests
)
SELECT *, CASE WHEN good AND verb = 'POST'
               THEN (SELECT coalesce(max(record_id), 0) FROM traffic_records)
                    + row_number() OVER (PARTITION BY good, verb ORDER BY request_id) END AS new_id
FROM judged
