SELECT time_features.hour AS hour_of_day, round_even(avg(traffic_volume), 0)::BIGINT AS avg_traffic,
       count(*) AS count
FROM traffic_docs GROUP BY 1
