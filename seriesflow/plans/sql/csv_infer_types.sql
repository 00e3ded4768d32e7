WITH cells AS (
    SELECT file_id, n, unnest(header) AS column_name, unnest(fields) AS value,
           generate_subscripts(fields, 1)::INT AS column_no
    FROM {{split_csv_lines}} WHERE fits
), filled AS (
    SELECT *, CASE WHEN n > 1 AND value NOT IN ('', 'None', 'NaN', 'n/a') THEN value END AS filled
    FROM cells
)
SELECT file_id, column_no, column_name,
       CASE WHEN count(filled) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(filled, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(filled, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double' ELSE 'string' END AS inferred_type,
       count(filled) AS filled_count, count(*) - 1 - count(filled) AS missing_count
FROM filled GROUP BY file_id, column_no, column_name
