SELECT obs_id, row_number() OVER w - 1 AS position, station_id, date_time,
       (epoch_us(date_time) - epoch_us(lag(date_time) OVER w)) // 1000000 AS gap_seconds
FROM observations WINDOW w AS (ORDER BY date_time NULLS LAST, obs_id)
