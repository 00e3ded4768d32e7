-- The page requests that are answered, with their defaults filled in.
SELECT request_id, station_id, coalesce(page_limit, 20) AS size,
       coalesce(page_offset, 0)::BIGINT AS skipped
FROM read_requests WHERE kind = 'page' AND size BETWEEN 1 AND 200 AND skipped >= 0
