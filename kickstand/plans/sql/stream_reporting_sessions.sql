WITH steps AS (
    SELECT *, last_reported - lag(last_reported) OVER (PARTITION BY station_id ORDER BY last_reported) AS step
    FROM readings
),
numbered AS (
    SELECT *, count(*) FILTER (step > 7200) OVER (PARTITION BY station_id ORDER BY last_reported) AS spell
    FROM steps
)
SELECT station_id, min(reported_at) AS started_at, max(reported_at) AS ended_at, count(*) AS readings
FROM numbered GROUP BY station_id, spell
