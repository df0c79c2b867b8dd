WITH points AS (
    SELECT station_id, utilization_rate AS y, temperature::DOUBLE AS x
    FROM station_hours JOIN hour_weather USING (hour_start)
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT station_id, count(*) AS station_hours,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM points GROUP BY ALL
