SELECT request_id, if(start_time IS NULL OR end_time IS NULL, 'invalid', 'ok') AS outcome,
       if(outcome = 'ok', count(record_id), NULL) AS row_count,
       if(outcome = 'ok', coalesce(sum(traffic_volume), 0), NULL)::BIGINT AS volume_sum,
       first(record_id ORDER BY date_time, record_id) AS first_record_id,
       last(record_id ORDER BY date_time, record_id) AS last_record_id
FROM read_requests q
LEFT JOIN traffic_records r
       ON r.station_id = q.station_id AND date_time BETWEEN start_time AND end_time
WHERE kind = 'range' GROUP BY request_id, start_time, end_time
