SELECT station_id, name AS station_name, lat AS latitude, lon AS longitude, capacity,
       bikes AS available_bikes, docks AS docks_available, utilization_rate, last_updated,
       temperature, wind_speed, cloudiness
FROM (SELECT DISTINCT station_id, bikes, docks, utilization_rate, last_updated, status_date
      FROM topic_status)
JOIN (SELECT DISTINCT station_id, name, lat, lon, capacity FROM topic_info) USING (station_id)
JOIN (SELECT DISTINCT weather_date, temperature, wind_speed, cloudiness FROM topic_weather)
    ON status_date = weather_date
