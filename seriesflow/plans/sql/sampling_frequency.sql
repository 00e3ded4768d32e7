SELECT (row_number() OVER (ORDER BY count(*) DESC, gap_seconds))::INT AS position, gap_seconds,
       count(*) AS gap_count
FROM {{observation_history}} WHERE gap_seconds IS NOT NULL GROUP BY gap_seconds QUALIFY position <= 5
