SELECT station_id, model_name,
       (row_number() OVER (PARTITION BY station_id, model_name ORDER BY term_id))::INT - 1
           AS position, feature_name, value
FROM {{document_terms}} WHERE recent
