SELECT weather_main, weather_description, round(avg(traffic_volume))::BIGINT AS avg_traffic,
       count(*) AS observations,
       (row_number() OVER (ORDER BY avg_traffic DESC, weather_main, weather_description))::INT
           AS position
FROM traffic_records JOIN weather_conditions USING (weather_id) GROUP BY 1, 2
