WITH RECURSIVE links AS (SELECT * FROM distances WHERE metres <= 500),
-- A neighbourhood's smallest id has no smaller neighbour, so walks need only start at such ids.
reached (station_id, origin) AS (
    SELECT station_id, station_id FROM positioned
    WHERE station_id NOT IN (SELECT station_id FROM links WHERE neighbor_id < station_id)
    UNION
    SELECT neighbor_id, origin FROM reached JOIN links USING (station_id) WHERE origin < neighbor_id
),
members AS (SELECT station_id, min(origin) AS neighborhood_id FROM reached GROUP BY ALL)
SELECT station_id, neighborhood_id, count(*) OVER island AS stations,
       (sum(coalesce(capacity, 0)) OVER island)::BIGINT AS total_capacity
FROM members JOIN positioned USING (station_id)
WINDOW island AS (PARTITION BY neighborhood_id)
