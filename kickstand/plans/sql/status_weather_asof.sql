SELECT station_id, last_reported, utilization_rate, observed_at AS weather_time,
       temperature, wind_speed, cloudiness, precipitation
FROM reports LEFT JOIN observations
    ON observed_at <= reported_at AND observed_at >= reported_at - INTERVAL 3600 SECONDS
QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY observed_at DESC) = 1
