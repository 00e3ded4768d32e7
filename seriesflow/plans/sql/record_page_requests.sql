WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date_time DESC, record_id DESC) AS n
    FROM traffic_records
)
SELECT request_id, (n - skipped)::INT AS position, ranked.* EXCLUDE (n)
FROM {{accepted_pages}} JOIN ranked USING (station_id) WHERE n - skipped BETWEEN 1 AND size
