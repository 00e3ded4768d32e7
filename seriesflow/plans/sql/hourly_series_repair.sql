WITH observed AS (
    SELECT station_id, date_trunc('hour', date_time) AS hour_start, count(*)::DOUBLE AS readings,
           avg(if(isfinite(COLUMNS('temp|_1h|clouds|volume')::DOUBLE), COLUMNS('temp|_1h|clouds|volume'), NULL))
    FROM observations WHERE date_time IS NOT NULL GROUP BY 1, 2
), hours AS (
    SELECT station_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM observed GROUP BY station_id
), cells AS (
    SELECT *, epoch(hour_start) / 3600 AS x, if(value IS NULL, NULL, {x: x, y: value}) AS point
    FROM (FROM hours LEFT JOIN observed USING (station_id, hour_start))
    UNPIVOT INCLUDE NULLS (value FOR name IN (readings, temp, rain_1h, snow_1h, clouds_all, traffic_volume))
), neighbours AS (
    SELECT *, last_value(point IGNORE NULLS) OVER (PARTITION BY station_id, name ORDER BY x) AS a,
           last_value(point IGNORE NULLS) OVER (PARTITION BY station_id, name ORDER BY x DESC) AS b
    FROM cells
), filled AS (
    SELECT *, coalesce(value, a.y + (b.y - a.y) * (x - a.x) / (b.x - a.x)) AS y FROM neighbours
)
SELECT station_id, hour_start, coalesce(max(value) FILTER (name = 'readings'), 0)::BIGINT AS reading_count,
       max(greatest(b.x - a.x - 1, 0)) FILTER (name = 'readings')::BIGINT AS gap_hours,
       max(y) FILTER (name = 'temp') AS temp, max(y) FILTER (name = 'rain_1h') AS rain_1h,
       max(y) FILTER (name = 'snow_1h') AS snow_1h, max(y) FILTER (name = 'clouds_all') AS clouds_all,
       max(y) FILTER (name = 'traffic_volume') AS traffic_volume
FROM filled GROUP BY station_id, hour_start
