WITH ids AS (
    SELECT record_id FROM traffic_records
    UNION ALL
    SELECT min(record_id) FROM staged_records WHERE record_id IS NOT NULL GROUP BY stage_id
)
SELECT 'record_id' AS check_name, record_id, NULL::BIGINT AS station_id,
       NULL::TIMESTAMP AS date_time, count(*) AS row_count
FROM ids GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'station_time', NULL, station_id, date_time, count(*)
FROM traffic_records GROUP BY station_id, date_time HAVING count(*) > 1
