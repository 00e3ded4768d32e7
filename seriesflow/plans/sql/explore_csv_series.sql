WITH lagged AS (
    SELECT station_id, date_time, holiday, traffic_volume AS v,
           CASE WHEN lag(traffic_volume, 24) OVER w IS NOT NULL THEN lag(traffic_volume) OVER w END
               AS l1,
           lag(traffic_volume, 24) OVER w AS l24, lag(traffic_volume, 168) OVER w AS l168,
           lag(traffic_volume, 720) OVER w AS l720,
           date_diff('second', lag(date_time) OVER w, date_time) AS gap
    FROM {{csv_ingest}} WINDOW w AS (PARTITION BY station_id ORDER BY date_time, traffic_volume)
), usual AS (
    SELECT station_id, gap FROM lagged WHERE gap IS NOT NULL GROUP BY station_id, gap
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, gap) = 1
)
SELECT station_id, count(*) AS row_count, min(date_time) AS first_time, max(date_time) AS last_time,
       avg(v) AS mean_volume, stddev_samp(v) AS std_volume,
       avg(v) FILTER (holiday = 'None') AS normal_mean,
       avg(v) FILTER (holiday <> 'None') AS holiday_mean, min(usual.gap) AS usual_gap_seconds,
       nullif(corr(v, l1), 'NaN') AS corr_1, nullif(corr(v, l24), 'NaN') AS corr_24,
       nullif(corr(v, l168), 'NaN') AS corr_168, nullif(corr(v, l720), 'NaN') AS corr_720
FROM lagged LEFT JOIN usual USING (station_id) GROUP BY station_id
