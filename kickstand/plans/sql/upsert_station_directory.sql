WITH winners AS (
    SELECT * FROM (
        SELECT false AS from_topic, * FROM directory
        UNION ALL BY NAME SELECT true AS from_topic, * FROM topic_info WHERE station_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY from_topic DESC, msg_offset DESC) = 1
)
SELECT station_id, w.msg_offset, w.name, w.lat, w.lon, w.capacity,
       CASE WHEN d.msg_offset IS NULL THEN 'inserted'
            WHEN (w.name, w.lat, w.lon, w.capacity) IS DISTINCT FROM (d.name, d.lat, d.lon, d.capacity)
                THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM winners w LEFT JOIN directory d USING (station_id)
