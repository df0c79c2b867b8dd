WITH described AS (
    SELECT station_id, name AS station_name, capacity FROM topic_info
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY msg_offset DESC) = 1
)
SELECT msg_offset, station_id, last_reported, station_name, capacity, utilization_rate,
       temperature, wind_speed, cloudiness
FROM topic_readings JOIN described USING (station_id) JOIN topic_conditions USING (status_date)
