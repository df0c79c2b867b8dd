WITH news AS (
    SELECT station_id, make_timestamp(epoch_us(received_at)) AS known_from, capacity FROM info_archive
    QUALIFY row_number() OVER (PARTITION BY station_id, received_at ORDER BY msg_offset DESC) = 1
),
gaps AS (
    SELECT r.station_id, bikes::BIGINT + docks + num_bikes_disabled + num_docks_disabled - capacity AS gap
    FROM reports r ASOF LEFT JOIN news n ON r.station_id = n.station_id AND reported_at >= known_from
)
SELECT station_id, count(*) AS reports, count(gap) AS checked,
       count(*) FILTER (gap > 0) AS over_capacity, count(*) FILTER (gap < 0) AS under_capacity,
       max(abs(gap)) AS max_gap
FROM gaps GROUP BY ALL
