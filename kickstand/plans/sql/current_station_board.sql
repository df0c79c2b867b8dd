WITH newest AS (
    SELECT * FROM archived_status WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY last_reported DESC NULLS LAST, msg_offset DESC) = 1
)
SELECT station_id, name, lat, lon, capacity, last_reported, num_bikes_available,
       num_docks_available, is_renting, utilization_rate,
       CASE WHEN directory.msg_offset IS NULL THEN 'status_only'
            WHEN newest.msg_offset IS NULL THEN 'info_only' ELSE 'both' END AS known_from
FROM newest FULL JOIN directory USING (station_id)
