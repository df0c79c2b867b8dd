SELECT station_id, status_date, name AS station_name, lat AS latitude, lon AS longitude, capacity,
       bikes AS available_bikes, docks AS docks_available, utilization_rate, last_updated,
       status_hour AS hour_of_day, temperature, wind_speed, cloudiness
FROM station_days JOIN directory USING (station_id) JOIN daily_conditions USING (status_date)
