SELECT (row_number() OVER (ORDER BY date_time DESC, doc_id DESC))::INT AS position, *
FROM {{flat_docs}} QUALIFY position <= 20
