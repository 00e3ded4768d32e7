WITH pairs AS (
    SELECT unnest([1, 168, 720]) AS lag, obs_id, station_id,
           unnest([if(lag_24 IS NULL, NULL, lag_1), lag_168, lag_720]) AS lagged_volume,
           traffic_volume AS current_volume
    FROM {{observation_history}}
)
SELECT * FROM pairs WHERE lagged_volume IS NOT NULL AND current_volume IS NOT NULL
