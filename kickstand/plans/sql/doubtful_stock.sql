SELECT station_id, age_seconds, bikes AS num_bikes_available, docks AS num_docks_available, capacity, doubt
FROM stock WHERE doubt IS NOT NULL
