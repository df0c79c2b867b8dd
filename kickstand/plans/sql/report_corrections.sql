WITH originals AS (
    SELECT station_id, last_reported, msg_offset, bikes, docks FROM readings
    QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY msg_offset) = 1
)
SELECT status_date, count(*) AS reports, count(*) FILTER (r.msg_offset > o.msg_offset) AS resent,
       count(*) FILTER (r.bikes IS DISTINCT FROM o.bikes OR r.docks IS DISTINCT FROM o.docks) AS corrected,
       max(abs(r.bikes::BIGINT - o.bikes)) AS max_bike_change
FROM reports r JOIN originals o USING (station_id, last_reported)
GROUP BY ALL
