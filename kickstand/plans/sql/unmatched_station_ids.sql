WITH unmatched AS (
    SELECT station_id, count(*) AS readings, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM archived_status ANTI JOIN directory USING (station_id)
    WHERE station_id IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT min(d.station_id) FROM directory d
           WHERE ltrim(lower(trim(d.station_id, ' ')), '0') = ltrim(lower(trim(u.station_id, ' ')), '0')
           HAVING count(*) = 1) AS likely_id
FROM unmatched u
