WITH cells AS (
    UNPIVOT (SELECT temp, rain_1h, snow_1h, clouds_all::DOUBLE AS clouds_all,
                    traffic_volume::DOUBLE AS traffic_volume FROM observations)
    ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM (SELECT unnest(['temp', 'rain_1h', 'snow_1h', 'clouds_all', 'traffic_volume']) AS column_name)
LEFT JOIN (SELECT * FROM cells WHERE isfinite(x)) USING (column_name) GROUP BY column_name
