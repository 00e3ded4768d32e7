-- Every stored document as it stands, then as each well-formed request to it leaves it.
WITH calls AS (
    SELECT DISTINCT * REPLACE (lower(doc_id) AS doc_id) FROM doc_requests
    WHERE regexp_full_match(doc_id, '[0-9a-fA-F]{24}')
      AND (verb IN ('GET', 'DELETE') OR verb = 'PUT'
           AND (weather IS NULL OR weather.main IS NOT NULL AND weather.description IS NOT NULL)
           AND (weather IS NOT NULL OR holiday IS NOT NULL OR coalesce(temp_kelvin, temp_celsius,
                rain_1h_mm, snow_1h_mm, clouds_pct, traffic_volume, is_holiday::INT) IS NOT NULL))
), events AS (
    SELECT * FROM calls SEMI JOIN traffic_docs USING (doc_id)
    UNION ALL BY NAME
    SELECT *, 'PUT' AS verb FROM traffic_docs
)
SELECT doc_id, request_id, bool_or(verb = 'DELETE') OVER w AS deleted,
       last_value(if(verb = 'PUT', COLUMNS('holiday|temp_|_mm|clouds|volume|weather'), NULL)
                  IGNORE NULLS) OVER w
FROM events WINDOW w AS (PARTITION BY doc_id ORDER BY request_id NULLS FIRST)
