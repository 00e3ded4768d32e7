SELECT * FROM {{flat_docs}}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date_time DESC, doc_id DESC) = 1
