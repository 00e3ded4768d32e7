SELECT r.*, holiday_name, weather_main, weather_description
FROM traffic_records r JOIN holidays USING (holiday_id) JOIN weather_conditions USING (weather_id)
