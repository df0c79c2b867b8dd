WITH instants AS (
    SELECT *, observed_at - to_seconds(utc_offset_seconds) AS weather_time
    FROM archived_weather, (VALUES (-14400), (-18000)) offsets(utc_offset_seconds)
    WHERE timezone('America/New_York', timezone('UTC', weather_time)) = observed_at
),
meant AS (
    SELECT * FROM instants
    WINDOW message AS (PARTITION BY msg_offset)
    QUALIFY weather_time = coalesce(
        max(weather_time) FILTER (epoch_us(weather_time) <= epoch_us(received_at)) OVER message,
        min(weather_time) OVER message)
),
newest AS (
    SELECT * FROM meant QUALIFY row_number() OVER (PARTITION BY weather_time ORDER BY msg_offset DESC) = 1
)
SELECT weather_time, "timestamp" AS local_time, utc_offset_seconds, temperature,
       count(reported_at) AS reports, avg(bikes) AS avg_bikes
FROM newest LEFT JOIN reports
  ON reported_at >= weather_time AND reported_at < weather_time + INTERVAL 900 SECOND
GROUP BY ALL
