SELECT * FROM {{star_join}} ORDER BY date_time DESC, record_id DESC LIMIT 1
