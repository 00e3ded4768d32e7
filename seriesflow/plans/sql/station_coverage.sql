WITH both_levels AS (
    SELECT station_id, date_time FROM observations UNION ALL SELECT NULL, date_time FROM observations
), steps AS (
    SELECT *, epoch_us(date_time)
              - epoch_us(lag(date_time) OVER (PARTITION BY station_id ORDER BY date_time)) AS micros
    FROM both_levels
)
SELECT station_id, count(*) AS row_count, count(*) - count(date_time) AS undated_rows,
       min(date_time) AS first_time, max(date_time) AS last_time,
       count(DISTINCT date_trunc('hour', date_time)) AS covered_hours,
       coalesce(date_diff('hour', date_trunc('hour', first_time), date_trunc('hour', last_time))
                + 1 - covered_hours, 0) AS missing_hours,
       max(micros) // 1000000 AS longest_gap_seconds
FROM steps GROUP BY station_id
UNION ALL
SELECT NULL, 0, 0, NULL, NULL, 0, 0, NULL WHERE NOT EXISTS (SELECT * FROM observations)
