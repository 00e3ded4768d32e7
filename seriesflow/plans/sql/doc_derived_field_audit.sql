WITH pairs AS (
    SELECT doc_id,
           unnest(['is_holiday', 'temp_celsius', 'year', 'month', 'day', 'hour', 'day_of_week',
                   'is_weekend']) AS field,
           unnest([is_holiday::INT, temp_celsius, year, month, day, hour, day_of_week,
                   is_weekend::INT]) AS stored,
           unnest([(coalesce(holiday, 'None') <> 'None')::INT, temp_kelvin - 273.15, year(date_time),
                   month(date_time), day(date_time), hour(date_time), isodow(date_time) - 1,
                   (isodow(date_time) > 5)::INT]) AS expected
    FROM {{flat_docs}}
)
SELECT * FROM pairs WHERE isfinite(stored) AND isfinite(expected) AND abs(stored - expected) > 0.006
