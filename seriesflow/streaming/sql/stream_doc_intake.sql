WITH stations AS (
    SELECT station_id, count(*) FILTER (accepted) AS taken, count(*) AS offered,
           max(struct_pack(date_time, payload_id, traffic_volume)) FILTER (accepted) AS latest
    FROM {{conformed_payloads}} GROUP BY station_id
)
SELECT station_id, taken AS accepted, offered - taken AS rejected,
       latest.payload_id AS latest_payload_id, latest.date_time AS latest_time,
       latest.traffic_volume AS latest_volume
FROM stations
