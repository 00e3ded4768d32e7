SELECT obs_id, (row_number() OVER (ORDER BY obs_id))::INT AS position, * EXCLUDE (obs_id)
FROM observations QUALIFY position <= 5
