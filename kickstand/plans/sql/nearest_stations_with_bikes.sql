WITH newest AS (
    SELECT station_id AS neighbor_id, bikes, is_renting FROM reports
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY last_reported DESC) = 1
)
SELECT station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY round(metres), neighbor_id)::INTEGER AS place,
       neighbor_id, round(metres)::INTEGER AS distance_m, bikes AS neighbor_bikes
FROM distances JOIN newest USING (neighbor_id)
WHERE is_renting = 1 AND bikes > 0 AND round(metres) <= 1000
QUALIFY place <= 3
