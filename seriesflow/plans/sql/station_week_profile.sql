WITH hours AS (
    SELECT station_id, isodow(date_time)::INT - 1 AS day_of_week, hour(date_time)::INT AS hour_of_day,
           isodow(date_time) > 5 AS is_weekend, count(*) AS record_count,
           avg(traffic_volume) AS mean_volume
    FROM traffic_records JOIN holidays USING (holiday_id) WHERE holiday_name = 'None' GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY station_id, day_of_week
                             ORDER BY mean_volume DESC, hour_of_day) = 1 AS is_peak
FROM hours
