SELECT obs_id, station_id, date_time, traffic_volume, lag_1, lag_24, lag_168, lag_720, gap_seconds
FROM {{observation_history}}
