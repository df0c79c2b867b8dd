SELECT station_id, last_reported, msg_offset, num_bikes_available, num_docks_available
FROM topic_readings
QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY msg_offset) = 1
