SELECT strftime(date_time, '%Y-%m') AS period, count(*) AS row_count,
       count(DISTINCT station_id) AS station_count, min(date_time) AS first_time,
       max(date_time) AS last_time, sum(traffic_volume)::BIGINT AS volume_sum
FROM traffic_records GROUP BY 1
