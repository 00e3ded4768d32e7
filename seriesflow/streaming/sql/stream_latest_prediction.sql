SELECT station_id, model_name, doc_id, date_time, traffic_volume AS actual, history_rows,
       sum(weight * value) AS predicted, abs(actual - predicted) AS abs_error
FROM {{document_terms}} WHERE recent GROUP BY 1, 2, 3, 4, 5, 6
