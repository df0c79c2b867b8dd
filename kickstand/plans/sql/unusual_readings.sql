SELECT station_id, last_reported, status_hour AS hour_of_day, num_bikes_available,
       quantile_disc(bikes, 0.25) OVER usual AS q1, quantile_disc(bikes, 0.75) OVER usual AS q3
FROM reports WHERE bikes IS NOT NULL
WINDOW usual AS (PARTITION BY station_id, status_hour)
QUALIFY bikes NOT BETWEEN q1 - 1.5 * (q3::DOUBLE - q1) AND q3 + 1.5 * (q3::DOUBLE - q1)
