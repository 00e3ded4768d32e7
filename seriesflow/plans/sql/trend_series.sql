SELECT obs_id, unnest(['traffic_volume', 'ma_24', 'ma_168']) AS series, station_id, date_time,
       unnest([traffic_volume, ma_24, ma_168]) AS value
FROM {{observation_history}}
