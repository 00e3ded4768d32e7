SELECT stage_id, 'holiday_id' AS column_name, holiday_id AS missing_id, record_id
FROM staged_records ANTI JOIN holidays USING (holiday_id) WHERE holiday_id IS NOT NULL
UNION
SELECT stage_id, 'weather_id', weather_id, record_id
FROM staged_records ANTI JOIN weather_conditions USING (weather_id) WHERE weather_id IS NOT NULL
