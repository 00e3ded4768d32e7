SELECT file_id, station_id, count(*) FILTER (reasons = '') AS accepted_lines,
       count(*) FILTER (reasons <> '') AS rejected_lines,
       coalesce(sum(traffic_volume) FILTER (reasons = ''), 0)::BIGINT AS volume_sum,
       min(date_time) FILTER (reasons = '') AS first_time,
       max(date_time) FILTER (reasons = '') AS last_time
FROM csv_files LEFT JOIN {{checked_csv_lines}} USING (file_id, station_id) GROUP BY 1, 2
