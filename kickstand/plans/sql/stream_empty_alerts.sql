WITH accepted AS (
    SELECT msg_offset, station_id, last_reported, bikes = 0 AS is_empty
    FROM topic_readings WHERE bikes IS NOT NULL
    QUALIFY last_reported > coalesce(max(last_reported) OVER (
        PARTITION BY station_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
),
turns AS (
    SELECT * FROM accepted
    QUALIFY is_empty <> lag(is_empty, 1, false) OVER (PARTITION BY station_id ORDER BY msg_offset)
)
SELECT msg_offset, station_id, last_reported, CASE WHEN is_empty THEN 'empty' ELSE 'refilled' END AS alert,
       CASE WHEN NOT is_empty
            THEN last_reported - lag(last_reported) OVER (PARTITION BY station_id ORDER BY msg_offset)
       END AS empty_seconds
FROM turns
