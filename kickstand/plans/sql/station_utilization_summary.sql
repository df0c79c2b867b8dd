SELECT station_id, name, capacity, count(*) AS reports, avg(utilization_rate) AS avg_utilization,
       min(utilization_rate) AS min_utilization, max(utilization_rate) AS max_utilization,
       median(utilization_rate) AS median_utilization,
       stddev_samp(utilization_rate) AS stddev_utilization
FROM reports LEFT JOIN directory USING (station_id) GROUP BY ALL
