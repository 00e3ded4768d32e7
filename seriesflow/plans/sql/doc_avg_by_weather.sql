SELECT weather_main, weather_description, round_even(avg(traffic_volume), 0)::BIGINT AS avg_traffic,
       count(*) AS observations,
       (row_number() OVER (ORDER BY avg(traffic_volume) DESC, weather_main NULLS FIRST,
                                    weather_description NULLS FIRST))::INT AS position
FROM {{flat_docs}} GROUP BY 1, 2
