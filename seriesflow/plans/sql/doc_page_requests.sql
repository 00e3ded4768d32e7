WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date_time DESC, doc_id DESC) AS n
    FROM {{flat_docs}}
)
SELECT request_id, (n - skipped)::INT AS position, doc_id, date_time, traffic_volume, weather_main,
       weather_description
FROM {{accepted_pages}} JOIN ranked USING (station_id) WHERE n - skipped BETWEEN 1 AND size
