WITH history AS (
    SELECT DISTINCT * FROM archived_status
    UNION ALL
    SELECT * FROM topic_status
    WHERE msg_offset NOT IN (SELECT msg_offset FROM status_archive)
      AND msg_offset IN (
          SELECT msg_offset FROM messages WHERE source = 'station_status' AND record IS NOT NULL)
)
SELECT coalesce(status_date::VARCHAR, 'unknown') AS status_day, count(*) AS stored_rows,
       count(*) FILTER (origin = 'topic') AS added_rows, count(DISTINCT station_id) AS stations,
       max(msg_offset) AS last_offset, sum(bikes)::BIGINT AS total_bikes
FROM history GROUP BY ALL
