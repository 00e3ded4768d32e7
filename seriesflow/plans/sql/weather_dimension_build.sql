WITH spellings AS (
    SELECT weather_main, weather_description, count(*) AS n FROM observations
    WHERE length(weather_main) <= 50 AND length(weather_description) <= 100 GROUP BY 1, 2
), merged AS (
    SELECT weather_main, weather_description, count(*) OVER alike AS spelling_count,
           (sum(n) OVER alike)::BIGINT AS observation_count
    FROM spellings
    WINDOW alike AS (PARTITION BY lower(strip_accents(weather_main)),
                                  lower(strip_accents(weather_description)))
    QUALIFY row_number() OVER (alike ORDER BY n DESC, weather_main, weather_description) = 1
)
SELECT row_number() OVER (ORDER BY weather_main, weather_description) AS weather_id, * FROM merged
