SELECT request_id, if(r.record_id IS NULL, 'not_found', 'ok') AS outcome, g.record_id,
       r.* EXCLUDE (record_id)
FROM (SELECT DISTINCT request_id, record_id FROM record_requests WHERE verb = 'GET') g
LEFT JOIN traffic_records r ON r.record_id = g.record_id
