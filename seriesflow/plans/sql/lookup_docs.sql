WITH gets AS (
    SELECT DISTINCT request_id,
           if(regexp_full_match(doc_id, '[0-9a-fA-F]{24}'), lower(doc_id), NULL) AS wanted
    FROM doc_requests WHERE verb = 'GET'
)
SELECT request_id,
       CASE WHEN wanted IS NULL THEN 'invalid' WHEN doc_id IS NULL THEN 'not_found' ELSE 'ok' END
           AS outcome, d.*
FROM gets LEFT JOIN {{flat_docs}} d ON d.doc_id = wanted
