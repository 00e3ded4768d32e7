WITH stored AS (
    SELECT * FROM {{doc_json_scan}} JOIN {{doc_store_validation}} USING (payload_id) WHERE valid
), labelled AS (
    SELECT 'hour' AS report, hour::VARCHAR AS label, NULL::VARCHAR AS detail, traffic_volume
    FROM stored
    UNION ALL
    SELECT 'day_type', if(is_holiday, 'Holiday', 'Normal Day'), is_holiday::VARCHAR, traffic_volume
    FROM stored
    UNION ALL
    SELECT 'weather', weather_main, weather_description, traffic_volume FROM stored
)
SELECT report, label, detail, round_even(avg(traffic_volume), 0)::BIGINT AS avg_traffic,
       if(report = 'day_type', min(traffic_volume), NULL) AS min_traffic,
       if(report = 'day_type', max(traffic_volume), NULL) AS max_traffic, count(*) AS record_count
FROM labelled GROUP BY report, label, detail
