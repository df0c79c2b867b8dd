WITH marked AS (
    SELECT *, {name: name, lat: lat, lon: lon, capacity: capacity} AS description,
           description IS DISTINCT FROM lag(description) OVER (
               PARTITION BY station_id ORDER BY msg_offset) AS changed
    FROM (SELECT DISTINCT * FROM info_archive WHERE station_id IS NOT NULL)
),
numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY station_id ORDER BY msg_offset))::INTEGER AS version_no
    FROM marked
)
SELECT station_id, version_no, name, lat, lon, capacity,
       make_timestamp(epoch_us(arg_min(received_at, msg_offset))) AS valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to,
       count(*) AS messages
FROM numbered GROUP BY station_id, version_no, name, lat, lon, capacity
