SELECT column_name, spelling, lower(spelling) AS folded, count(*) AS row_count
FROM (UNPIVOT observations ON holiday, weather_main, weather_description
      INTO NAME column_name VALUE spelling)
GROUP BY column_name, spelling QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
