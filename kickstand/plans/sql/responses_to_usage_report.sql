WITH published_weather AS (
    SELECT answer -> 'current_weather' AS seen, seen ->> 'time' AS time_text,
           CASE WHEN length(time_text) = 16
                THEN try_strptime(time_text, '%Y-%m-%dT%H:%M')::DATE END AS status_date,
           try_cast((seen -> 'temperature')::VARCHAR AS FLOAT) AS temperature,
           try_cast((seen -> 'windspeed')::VARCHAR AS FLOAT) AS wind_speed
    FROM polls WHERE source = 'weather_data'
)
SELECT status_hour, status_date, count(DISTINCT station_id) AS active_stations,
       sum(bikes)::BIGINT AS total_bikes_available, sum(docks)::BIGINT AS total_docks_available,
       avg(temperature) AS avg_temperature, avg(wind_speed) AS avg_wind_speed
FROM status_rows JOIN published_weather USING (status_date)
WHERE origin = 'response'
GROUP BY ALL
