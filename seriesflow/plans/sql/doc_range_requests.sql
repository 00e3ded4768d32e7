SELECT request_id, (row_number() OVER (w ORDER BY date_time, doc_id))::INT AS position, doc_id,
       date_time, traffic_volume, count(*) OVER w > 500 AS truncated
FROM read_requests JOIN traffic_docs USING (station_id)
WHERE kind = 'range' AND date_time BETWEEN start_time AND end_time
WINDOW w AS (PARTITION BY request_id) QUALIFY position <= 500
