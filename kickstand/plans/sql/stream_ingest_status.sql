SELECT msg_offset, arrived_at AS received_at, station_id, last_reported, status_date, status_hour,
       num_bikes_available, num_docks_available, utilization_rate
FROM topic_readings
