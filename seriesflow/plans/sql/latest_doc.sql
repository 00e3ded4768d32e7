SELECT * FROM {{flat_docs}} ORDER BY date_time DESC, doc_id DESC LIMIT 1
