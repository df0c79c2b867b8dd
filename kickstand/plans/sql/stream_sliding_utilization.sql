WITH spans AS (
    SELECT utilization_rate, last_reported - last_reported % 900 - 900 * unnest(range(4)) AS opens
    FROM topic_readings WHERE utilization_rate IS NOT NULL
)
SELECT make_timestamp(opens * 1000000) AS span_start, count(*) AS readings,
       avg(utilization_rate) AS avg_utilization, min(utilization_rate) AS min_utilization,
       max(utilization_rate) AS max_utilization
FROM spans GROUP BY ALL
