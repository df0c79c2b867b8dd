SELECT arrived_at::DATE AS received_date, station_id, count(*) AS estimated_readings,
       (sum(count(*)) OVER (PARTITION BY received_date))::BIGINT AS day_readings
FROM archived_status WHERE station_id IS NOT NULL GROUP BY received_date, station_id
QUALIFY estimated_readings * 50 >= day_readings
