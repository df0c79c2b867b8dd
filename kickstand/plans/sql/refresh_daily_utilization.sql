WITH days AS (
    SELECT * FROM (SELECT * FROM readings UNION ALL SELECT * FROM topic_readings)
    QUALIFY row_number() OVER (PARTITION BY station_id, status_date
                               ORDER BY last_reported DESC, origin = 'topic' DESC, msg_offset DESC) = 1
)
SELECT status_date, count(*) AS stations, avg(utilization_rate) AS avg_utilization,
       max(utilization_rate) AS max_utilization, min(utilization_rate) AS min_utilization,
       stddev_samp(utilization_rate) AS stddev_utilization,
       status_date IN (SELECT status_date FROM topic_readings) AS refreshed
FROM days GROUP BY status_date
