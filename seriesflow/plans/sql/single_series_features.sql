SELECT record_id, row_number() OVER w - 1 AS position, traffic_volume,
       lag(traffic_volume, 1) OVER w AS lag_1, lag(traffic_volume, 24) OVER w AS lag_24,
       lag(traffic_volume, 168) OVER w AS lag_168, lag(traffic_volume, 720) OVER w AS lag_720,
       if(position >= 23, avg(traffic_volume) OVER (w ROWS 23 PRECEDING), NULL) AS ma_24,
       if(position >= 167, avg(traffic_volume) OVER (w ROWS 167 PRECEDING), NULL) AS ma_168
FROM traffic_records WINDOW w AS (ORDER BY date_time, record_id)
