SELECT (floor(temperature::DOUBLE / 5) * 5)::INTEGER AS temperature_band, precipitation > 0 AS is_wet,
       count(*) AS station_hours, count(DISTINCT hour_start) AS distinct_hours,
       avg(utilization_rate) AS avg_utilization, avg((bikes = 0)::INTEGER) AS empty_share
FROM station_hours JOIN hour_weather USING (hour_start)
WHERE utilization_rate IS NOT NULL AND temperature IS NOT NULL AND precipitation IS NOT NULL
GROUP BY ALL
