SELECT obs_id, station_id, date_time, ma_24, ma_168, partial_ma_24, partial_ma_168
FROM {{observation_history}}
