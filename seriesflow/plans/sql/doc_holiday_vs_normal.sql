SELECT is_holiday, if(is_holiday, 'Holiday', 'Normal Day') AS day_type,
       round_even(avg(traffic_volume), 0)::BIGINT AS avg_traffic, min(traffic_volume) AS min_traffic,
       max(traffic_volume) AS max_traffic, count(*) AS count
FROM traffic_docs GROUP BY is_holiday
