WITH timeline AS (
    SELECT c.request_id, c.verb, c.good, if(c.verb = 'POST', c.new_id, c.record_id) AS record_id,
           r.record_id IS NOT NULL
               AND count_if(c.verb = 'DELETE') OVER w = (c.verb = 'DELETE')::INT AS found,
           coalesce(last_value(if(c.good AND c.verb = 'PUT', c.traffic_volume, NULL) IGNORE NULLS)
                    OVER w, r.traffic_volume) AS stored_volume, c.traffic_volume AS sent_volume
    FROM {{checked_record_requests}} c LEFT JOIN traffic_records r ON r.record_id = c.record_id
    WINDOW w AS (PARTITION BY c.record_id ORDER BY c.request_id)
)
SELECT request_id, verb,
       CASE WHEN verb NOT IN ('POST', 'GET', 'PUT', 'DELETE') THEN 'invalid'
            WHEN verb <> 'POST' AND NOT found THEN 'not_found'
            WHEN verb IN ('POST', 'PUT') AND NOT good THEN 'invalid' ELSE 'ok' END AS outcome,
       record_id,
       CASE WHEN outcome <> 'ok' OR verb = 'DELETE' THEN NULL WHEN verb = 'POST' THEN sent_volume
            ELSE stored_volume END AS traffic_volume
FROM timeline
