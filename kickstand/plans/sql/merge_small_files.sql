SELECT status_date, count(*) AS stored_rows, count(DISTINCT station_id) AS stations,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(bikes)::BIGINT AS total_bikes, 1::BIGINT AS data_files
FROM topic_readings GROUP BY ALL
