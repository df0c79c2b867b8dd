SELECT status_date, floor(lat * 100)::INTEGER AS cell_lat, floor(lon * 100)::INTEGER AS cell_lon,
       count(*) AS stations, sum(d.bikes)::BIGINT AS bikes, sum(d.docks)::BIGINT AS docks,
       sum(d.bikes) / nullif(sum(d.bikes) + sum(d.docks), 0) AS utilization_rate
FROM station_days d JOIN positioned USING (station_id)
WHERE d.bikes IS NOT NULL AND d.docks IS NOT NULL
GROUP BY ALL
