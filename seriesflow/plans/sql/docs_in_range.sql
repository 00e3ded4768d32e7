SELECT row_number() OVER (ORDER BY date_time, doc_id) AS position, *
FROM {{flat_docs}} WHERE date_time BETWEEN '2012-10-02 00:00:00' AND '2012-10-02 23:59:59'
