WITH labels AS (
    SELECT obs_id, unnest([1, 2, 3]) AS column_no,
           unnest(['holiday_' || coalesce(holiday, 'None'), 'weather_main_' || weather_main,
                   'weather_description_' || weather_description]) AS feature_name
    FROM observations
), kept AS (
    SELECT * FROM labels QUALIFY feature_name > min(feature_name) OVER (PARTITION BY column_no)
)
SELECT obs_id, (dense_rank() OVER (ORDER BY column_no, feature_name))::INT - 1 AS feature_index,
       feature_name
FROM kept
