WITH stored AS (SELECT DISTINCT * FROM readings UNION ALL SELECT * FROM topic_readings)
SELECT station_id, status_date, count(*) AS readings,
       if(status_date >= (SELECT max(arrived_at)::DATE - 7 FROM stored), count(*), 0) AS kept_rows,
       min(bikes) AS min_bikes, max(bikes) AS max_bikes, avg(bikes) AS avg_bikes
FROM stored GROUP BY station_id, status_date
