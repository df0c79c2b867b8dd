WITH periods AS (
    SELECT station_id, utilization_rate, unnest(['hour', 'day', 'month', 'all']) AS grain,
           unnest([last_updated[:13], last_updated[:10], last_updated[:7], 'all']) AS period_label
    FROM reports
)
SELECT grain, period_label, count(*) AS reports, count(DISTINCT station_id) AS active_stations,
       avg(utilization_rate) AS avg_utilization, min(utilization_rate) AS min_utilization,
       max(utilization_rate) AS max_utilization
FROM periods GROUP BY ALL
