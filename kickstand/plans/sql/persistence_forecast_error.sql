WITH pairs AS (
    SELECT lead(utilization_rate) OVER (PARTITION BY station_id ORDER BY status_date)
           - utilization_rate AS miss
    FROM station_days
)
SELECT count(miss) AS pairs, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       max(abs(miss)) AS max_error
FROM pairs
