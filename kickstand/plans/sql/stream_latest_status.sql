SELECT station_id, last_reported, msg_offset, num_bikes_available, num_docks_available, is_renting,
       count(*) OVER (PARTITION BY station_id) AS messages
FROM topic_readings
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY last_reported DESC, msg_offset DESC) = 1
