-- Scoring features, once over each station's whole history and once over its `recent` 200 documents.
WITH scoped AS (
    SELECT *, unnest([false, true]) AS recent FROM {{document_readings}}
), kept AS (
    SELECT * FROM scoped
    QUALIFY NOT recent OR row_number() OVER (PARTITION BY recent, station_id
                                             ORDER BY date_time DESC, doc_id DESC) <= 200
)
SELECT *, (row_number() OVER w)::INT - 1 AS position,
       (count(*) OVER (PARTITION BY recent, station_id))::INT AS history_rows,
       lag(traffic_volume, 1, 0) OVER w AS lag_1, lag(traffic_volume, 24, 0) OVER w AS lag_24,
       lag(traffic_volume, 168, 0) OVER w AS lag_168, lag(traffic_volume, 720, 0) OVER w AS lag_720,
       avg(traffic_volume) OVER (w ROWS 23 PRECEDING) AS ma_24,
       avg(traffic_volume) OVER (w ROWS 167 PRECEDING) AS ma_168
FROM kept WINDOW w AS (PARTITION BY recent, station_id ORDER BY date_time, doc_id)
