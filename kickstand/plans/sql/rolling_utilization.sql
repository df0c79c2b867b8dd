SELECT station_id, last_reported, utilization_rate, count(utilization_rate) OVER span AS reports_24h,
       avg(utilization_rate) OVER span AS avg_24h, min(utilization_rate) OVER span AS min_24h,
       max(utilization_rate) OVER span AS max_24h
FROM reports
WINDOW span AS (PARTITION BY station_id ORDER BY last_reported RANGE 86399 PRECEDING)
