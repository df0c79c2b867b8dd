WITH levels AS (
    SELECT station_id, hour_start, utilization_rate,
           list_reduce(list(utilization_rate) OVER (PARTITION BY station_id ORDER BY hour_start),
                       lambda so_far, rate: 0.3 * rate + 0.7 * so_far) AS smoothed
    FROM station_hours WHERE utilization_rate IS NOT NULL
)
SELECT *, lag(smoothed) OVER (PARTITION BY station_id ORDER BY hour_start) AS forecast FROM levels
