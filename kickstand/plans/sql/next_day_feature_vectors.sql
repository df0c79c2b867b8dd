SELECT station_id, status_date, lead(status_date) OVER station AS label_date,
       [lead(temperature) OVER station, lead(wind_speed) OVER station, lead(cloudiness) OVER station,
        status_hour, capacity] AS features,
       lead(utilization_rate) OVER station AS label
FROM station_days JOIN directory USING (station_id) JOIN daily_conditions USING (status_date)
WINDOW station AS (PARTITION BY station_id ORDER BY status_date)
QUALIFY label IS NOT NULL AND list_count(features) = 5
