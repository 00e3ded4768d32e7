WITH calls AS (
    SELECT c.* FROM {{checked_record_requests}} c JOIN {{record_request_outcomes}} o USING (request_id)
    WHERE outcome = 'ok'
), events AS (
    SELECT * FROM calls WHERE verb IN ('GET', 'PUT')
    UNION ALL BY NAME
    SELECT *, 'PUT' AS verb FROM traffic_records
), states AS (
    SELECT request_id, verb, record_id, first_value(COLUMNS('station_id|date_time')) OVER w,
           last_value(if(verb = 'PUT', COLUMNS('_1h|holiday|weather|temp|clouds|volume'), NULL)
                      IGNORE NULLS) OVER w
    FROM events WINDOW w AS (PARTITION BY record_id ORDER BY request_id NULLS FIRST)
)
SELECT * FROM states WHERE request_id IS NOT NULL
UNION ALL
SELECT request_id, verb, new_id, station_id, date_time, holiday_id, weather_id, temp, coalesce(rain_1h, 0),
       coalesce(snow_1h, 0), clouds_all, traffic_volume
FROM calls WHERE verb = 'POST'
