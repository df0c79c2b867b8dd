SELECT hour_start, count(*) AS readings, sum(bikes)::BIGINT AS total_bikes_available,
       sum(docks)::BIGINT AS total_docks_available
FROM (SELECT *, hour_start + INTERVAL 70 MINUTES AS deadline FROM topic_readings)
WHERE arrived_at < deadline AND deadline <= (SELECT max(arrived_at) FROM topic_status)
GROUP BY ALL
