WITH span AS (
    SELECT min(traffic_volume)::BIGINT AS least, max(traffic_volume)::BIGINT AS most,
           if(least = most, least - 0.5, least) AS low, greatest(most - least, 1) AS width
    FROM observations HAVING least IS NOT NULL
), bins AS (
    SELECT *, unnest(range(1, 51))::INT AS bin_no FROM span
)
SELECT bin_no, low + width * (bin_no - 1) / 50 AS lower_edge, low + width * bin_no / 50 AS upper_edge,
       count(traffic_volume) AS row_count
FROM bins LEFT JOIN observations
       ON (traffic_volume - low) * 50 >= width * (bin_no - 1)
      AND ((traffic_volume - low) * 50 < width * bin_no OR bin_no = 50)
GROUP BY bin_no, low, width
