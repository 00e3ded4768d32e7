WITH winners AS (
    SELECT * EXCLUDE (stage_id, fault) FROM {{checked_staged_records}} WHERE fault IS NULL
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY record_id)
), differing AS (
    SELECT * FROM winners EXCEPT SELECT * FROM traffic_records
)
SELECT *, if(record_id IN (SELECT record_id FROM traffic_records), 'updated', 'inserted') AS change
FROM differing
UNION ALL
SELECT *, 'unchanged' FROM traffic_records ANTI JOIN differing USING (record_id)
