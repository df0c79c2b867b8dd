WITH successive AS (
    SELECT area_id, poll_id, lag(poll_id) OVER (PARTITION BY area_id ORDER BY poll_id) AS earlier
    FROM (SELECT DISTINCT area_id, poll_id FROM info_records WHERE poll_id IS NOT NULL)
    QUALIFY earlier IS NOT NULL
),
listed AS (
    SELECT poll_id AS listed_in, station_id, {name: name, lat: lat, lon: lon, capacity: capacity} AS entry
    FROM info_records WHERE poll_id IS NOT NULL AND station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, station_id ORDER BY list_index DESC) = 1
)
SELECT poll_id, station_id, area_id,
       CASE WHEN was.entry IS NULL THEN 'added' WHEN now.entry IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       was.entry.capacity AS old_capacity, now.entry.capacity AS new_capacity
FROM (SELECT * FROM successive JOIN listed ON listed_in = earlier) was
FULL JOIN (SELECT * FROM successive JOIN listed ON listed_in = poll_id) now
    USING (poll_id, station_id, area_id)
WHERE was.entry IS DISTINCT FROM now.entry
