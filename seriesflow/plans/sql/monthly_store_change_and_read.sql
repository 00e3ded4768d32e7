WITH facts AS {{record_requests_replay}}
SELECT 'range' AS read_kind, row_number() OVER (ORDER BY date_time, record_id) AS position, *
FROM facts WHERE date_time BETWEEN '2012-10-02 00:00:00' AND '2012-10-02 23:59:59'
UNION ALL
(SELECT 'latest', 1, * FROM facts ORDER BY date_time DESC, record_id DESC LIMIT 1)
