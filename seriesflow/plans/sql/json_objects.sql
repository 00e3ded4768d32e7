-- Every payload, with its body in `j` if that is a JSON object.
SELECT payload_id, station_id,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS j
FROM doc_payloads
