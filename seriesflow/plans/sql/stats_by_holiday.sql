SELECT holiday_name, round(avg(traffic_volume))::BIGINT AS avg_traffic,
       min(traffic_volume) AS min_traffic, max(traffic_volume) AS max_traffic,
       count(*) AS record_count,
       (row_number() OVER (ORDER BY avg_traffic DESC, holiday_name))::INT AS position
FROM traffic_records JOIN holidays USING (holiday_id) GROUP BY holiday_name
