SELECT doc_id, model_name, station_id, date_time, traffic_volume AS actual,
       sum(weight * value) AS predicted, abs(actual - predicted) AS abs_error
FROM {{document_terms}} WHERE NOT recent GROUP BY 1, 2, 3, 4, 5
