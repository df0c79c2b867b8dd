SELECT status_hour, status_date, count(DISTINCT station_id) AS active_stations,
       sum(bikes)::BIGINT AS total_bikes_available, sum(docks)::BIGINT AS total_docks_available,
       avg(temperature) AS avg_temperature, avg(wind_speed) AS avg_wind_speed
FROM topic_status JOIN topic_weather ON status_date = weather_date
GROUP BY ALL
