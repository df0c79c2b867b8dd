SELECT station_id, (dayofweek(wall_clock) + 1)::INTEGER AS day_of_week,
       hour(wall_clock)::INTEGER AS hour_of_day, count(*) AS reports,
       avg(utilization_rate) AS avg_utilization, avg(bikes) AS avg_bikes
FROM (SELECT *, timezone('America/New_York', timezone('UTC', reported_at)) AS wall_clock FROM reports)
GROUP BY ALL
