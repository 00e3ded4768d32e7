SELECT stage_id, record_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN record_id IN (SELECT record_id FROM traffic_records)
              OR stage_id > min(stage_id) OVER (PARTITION BY record_id, fault) THEN 'duplicate_key'
            ELSE 'appended' END AS outcome
FROM {{checked_staged_records}}
