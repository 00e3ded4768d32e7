WITH seen AS (
    SELECT coalesce(holiday, 'None') AS holiday_name, count(*) AS n FROM observations GROUP BY 1
), stored AS (
    SELECT holiday_name, min(holiday_id) AS id FROM holidays GROUP BY 1
)
SELECT holiday_name,
       coalesce(id, (SELECT coalesce(max(holiday_id), 0) FROM holidays)
                    + row_number() OVER (PARTITION BY id ORDER BY holiday_name)) AS holiday_id,
       id IS NULL AS is_new, coalesce(n, 0) AS observation_count
FROM stored FULL JOIN seen USING (holiday_name)
WHERE id IS NOT NULL OR length(holiday_name) <= 100
