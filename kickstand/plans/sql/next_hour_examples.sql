WITH conditions AS (
    SELECT date_trunc('hour', observed_at) AS hour_start, avg(temperature) AS temperature,
           avg(wind_speed) AS wind_speed, avg(cloudiness) AS cloudiness
    FROM archived_weather GROUP BY ALL
)
SELECT now.station_id, now.hour_start, now.status_hour AS hour_of_day,
       (dayofweek(now.status_date) + 1)::INTEGER AS day_of_week, capacity, temperature, wind_speed,
       cloudiness, now.utilization_rate AS current_utilization,
       later.utilization_rate AS next_utilization, later.bikes = 0 AS next_empty
FROM station_hours now
JOIN station_hours later
    ON later.station_id = now.station_id AND later.hour_start = now.hour_start + INTERVAL 1 HOUR
LEFT JOIN directory ON directory.station_id = now.station_id
LEFT JOIN conditions ON conditions.hour_start = later.hour_start
WHERE now.utilization_rate IS NOT NULL AND later.utilization_rate IS NOT NULL
