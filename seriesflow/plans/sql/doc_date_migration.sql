WITH parsed AS (
    SELECT payload_id, j->>'date_time' AS text, date_time AS iso,
           CASE WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?')
                 AND text NOT LIKE '%-0000 %'
                THEN try_strptime(text, '%d-%m-%Y %H:%M') END AS day_first
    FROM {{scanned_payloads}} WHERE NOT corrupt
)
SELECT payload_id,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN text IS NULL THEN 'missing' ELSE 'unreadable' END AS source_format,
       coalesce(iso, day_first) AS date_time, strftime(date_time, '%Y-%m-%dT%H:%M:%S') AS iso_text,
       strftime(date_time, '%Y-%m-%d %H:%M:%S') AS sql_text
FROM parsed
