SELECT status_hour, status_date, count(DISTINCT station_id) AS active_stations,
       sum(bikes)::BIGINT AS total_bikes_available, sum(docks)::BIGINT AS total_docks_available,
       temperature AS avg_temperature, wind_speed AS avg_wind_speed
FROM topic_status JOIN topic_conditions USING (status_date) GROUP BY ALL
