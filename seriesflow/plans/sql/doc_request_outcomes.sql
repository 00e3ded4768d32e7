WITH states AS (
    SELECT *, (holiday, is_holiday, temp_kelvin, temp_celsius, rain_1h_mm, snow_1h_mm, clouds_pct,
               traffic_volume, weather) AS state
    FROM {{document_timeline}}
), steps AS (
    SELECT request_id, NOT lag(deleted) OVER w AS found,
           state IS DISTINCT FROM lag(state) OVER w AS modified
    FROM states WINDOW w AS (PARTITION BY doc_id ORDER BY request_id NULLS FIRST)
)
SELECT DISTINCT request_id, verb,
       CASE WHEN found THEN 'ok'
            WHEN verb NOT IN ('GET', 'PUT', 'DELETE')
              OR NOT coalesce(regexp_full_match(doc_id, '[0-9a-fA-F]{24}'), false) THEN 'invalid'
            WHEN verb <> 'PUT' THEN 'not_found'
            WHEN weather IS NOT NULL
            THEN if(weather.main IS NULL OR weather.description IS NULL, 'invalid', 'not_found')
            WHEN holiday IS NULL AND coalesce(temp_kelvin, temp_celsius, rain_1h_mm, snow_1h_mm,
                 clouds_pct, traffic_volume, is_holiday::INT) IS NULL THEN 'invalid'
            ELSE 'not_found' END AS outcome,
       if(found AND verb = 'PUT', modified::INT, NULL) AS modified_count
FROM doc_requests LEFT JOIN steps USING (request_id)
