WITH arrivals AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start,
           epoch_us(arrived_at) // 1000000 - last_reported AS delay,
           msg_offset > min(msg_offset) OVER (PARTITION BY station_id, last_reported) AS is_repeat,
           last_reported < max(last_reported) OVER (PARTITION BY station_id ORDER BY msg_offset) AS overtaken
    FROM (SELECT DISTINCT station_id, last_reported, msg_offset, arrived_at FROM readings)
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY hour_start ORDER BY delay)
              // count(*) OVER (PARTITION BY hour_start) AS reached
    FROM arrivals
)
SELECT hour_start, count(*) AS readings, count(*) FILTER (is_repeat) AS repeated,
       count(*) FILTER (overtaken) AS out_of_order, min(delay) FILTER (reached >= 50) AS median_lag,
       min(delay) FILTER (reached >= 95) AS p95_lag, max(delay) AS max_lag
FROM ranked GROUP BY ALL
