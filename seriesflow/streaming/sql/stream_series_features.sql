SELECT obs_id, station_id, date_time, lag_1, lag_24, lag_168, lag_720, ma_24, ma_168
FROM {{observation_history}}
