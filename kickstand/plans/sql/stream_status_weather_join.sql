WITH first_seen AS (
    SELECT observed_at, temperature, wind_speed, cloudiness FROM topic_weather
    QUALIFY row_number() OVER (PARTITION BY observed_at ORDER BY msg_offset) = 1
)
SELECT msg_offset, observed_at AS weather_time, station_id, last_reported, num_bikes_available,
       temperature, wind_speed, cloudiness
FROM topic_readings JOIN first_seen
    ON observed_at <= reported_at AND observed_at > reported_at - INTERVAL 900 SECONDS
