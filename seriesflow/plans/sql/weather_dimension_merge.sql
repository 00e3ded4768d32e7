WITH seen AS (
    SELECT weather_main, weather_description, count(*) AS n FROM observations GROUP BY 1, 2
), stored AS (
    SELECT weather_main, weather_description, min(weather_id) AS id
    FROM weather_conditions GROUP BY 1, 2
)
SELECT weather_main, weather_description,
       coalesce(id, (SELECT coalesce(max(weather_id), 0) FROM weather_conditions)
           + row_number() OVER (PARTITION BY id ORDER BY weather_main, weather_description))
           AS weather_id,
       id IS NULL AS is_new, coalesce(n, 0) AS observation_count
FROM stored FULL JOIN seen USING (weather_main, weather_description)
WHERE id IS NOT NULL OR (length(weather_main) <= 50 AND length(weather_description) <= 100)
