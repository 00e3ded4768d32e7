WITH sets (lag_set, names) AS (
    VALUES ('1,24', ['traffic_volume', 'lag_1', 'lag_24']), ('168', ['traffic_volume', 'lag_168']),
           ('720', ['traffic_volume', 'lag_720'])
), cells AS (
    SELECT *, generate_subscripts(names, 1) AS b
    FROM (SELECT *, generate_subscripts(names, 1) AS a FROM sets)
), points AS (
    SELECT unnest(['1,24', '168', '720']) AS lag_set,
           unnest([[traffic_volume, lag_1, lag_24], [traffic_volume, lag_168],
                   [traffic_volume, lag_720]]) AS v
    FROM {{observation_history}}
)
SELECT lag_set, names[a] AS column_a, names[b] AS column_b, count(v) AS row_count,
       nullif(corr(v[a], v[b]), 'NaN') AS correlation
FROM cells LEFT JOIN (SELECT * FROM points WHERE list_count(v) = len(v)) USING (lag_set)
GROUP BY 1, 2, 3
