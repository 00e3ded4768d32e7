SELECT hour(date_time)::INT AS hour_of_day, round(avg(traffic_volume))::BIGINT AS avg_traffic,
       count(*) AS total_records
FROM traffic_records GROUP BY 1
