-- The documents with their nested members as columns.
SELECT * EXCLUDE (weather, time_features), weather.main AS weather_main,
       weather.description AS weather_description, time_features.*
FROM traffic_docs
