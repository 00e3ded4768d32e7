-- The dated observations with their lags, gaps and both kinds of moving average.
SELECT *, lag(traffic_volume, 1) OVER w AS lag_1, lag(traffic_volume, 24) OVER w AS lag_24,
       lag(traffic_volume, 168) OVER w AS lag_168, lag(traffic_volume, 720) OVER w AS lag_720,
       (epoch_us(date_time) - epoch_us(lag(date_time) OVER w)) // 1000000 AS gap_seconds,
       if(count(traffic_volume) OVER daily = 24, avg(traffic_volume) OVER daily, NULL) AS ma_24,
       if(count(traffic_volume) OVER weekly = 168, avg(traffic_volume) OVER weekly, NULL) AS ma_168,
       avg(traffic_volume) OVER daily AS partial_ma_24,
       avg(traffic_volume) OVER weekly AS partial_ma_168
FROM observations WHERE date_time IS NOT NULL
WINDOW w AS (PARTITION BY station_id ORDER BY date_time, obs_id),
       daily AS (w ROWS 23 PRECEDING), weekly AS (w ROWS 167 PRECEDING)
