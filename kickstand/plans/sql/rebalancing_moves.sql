WITH queues AS (
    SELECT station_id, floor(lat * 50)::INTEGER AS zone_lat, floor(lon * 50)::INTEGER AS zone_lon,
           bikes > docks AS gives, abs(bikes::BIGINT - docks) // 2 AS amount,
           sum(amount) OVER (PARTITION BY zone_lat, zone_lon, gives
                             ORDER BY amount DESC, md5(station_id)) AS queue_end,
           queue_end - amount AS queue_start
    FROM stock JOIN positioned USING (station_id)
    WHERE doubt IS NULL
)
SELECT zone_lat, zone_lon, giver.station_id AS from_station, taker.station_id AS to_station,
       (least(giver.queue_end, taker.queue_end)
        - greatest(giver.queue_start, taker.queue_start))::BIGINT AS bikes
FROM queues giver JOIN queues taker USING (zone_lat, zone_lon)
WHERE giver.gives AND NOT taker.gives AND bikes > 0
