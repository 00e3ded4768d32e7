SELECT (row_number() OVER (ORDER BY date_time DESC, record_id DESC))::INT AS position, *
FROM traffic_records QUALIFY position <= 20
