WITH hours AS (
    SELECT station_id, date_trunc('hour', date_time) AS hour_start, avg(traffic_volume) AS volume
    FROM observations WHERE date_time IS NOT NULL AND traffic_volume IS NOT NULL GROUP BY 1, 2
)
SELECT *, max(volume) OVER (w RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS lag_1,
       max(volume) OVER (w RANGE BETWEEN 24 PRECEDING AND 24 PRECEDING) AS lag_24,
       max(volume) OVER (w RANGE BETWEEN 168 PRECEDING AND 168 PRECEDING) AS lag_168,
       max(volume) OVER (w RANGE BETWEEN 720 PRECEDING AND 720 PRECEDING) AS lag_720,
       avg(volume) OVER (w RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) AS prior_ma_24,
       avg(volume) OVER (w RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING) AS prior_ma_168,
       hour(hour_start)::INT AS hour_of_day, isodow(hour_start)::INT - 1 AS day_of_week
FROM hours WINDOW w AS (PARTITION BY station_id ORDER BY epoch_us(hour_start) // 3600000000)
