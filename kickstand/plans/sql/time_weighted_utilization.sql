WITH held AS (
    SELECT *, last_reported - last_reported % 86400 + 86400 AS midnight,
           least(lead(last_reported) OVER (PARTITION BY station_id ORDER BY last_reported),
                 last_reported + 7200) AS held_until
    FROM reports
),
spans AS (
    SELECT *, least(held_until, midnight) - last_reported AS span FROM held
    UNION ALL
    SELECT * REPLACE (status_date + 1 AS status_date), held_until - midnight FROM held
    WHERE held_until > midnight
)
SELECT station_id, status_date, sum(span)::BIGINT AS covered_seconds,
       coalesce(sum(span) FILTER (bikes = 0), 0)::BIGINT AS empty_seconds,
       coalesce(sum(span) FILTER (docks = 0), 0)::BIGINT AS full_seconds,
       coalesce(sum(span) FILTER (is_renting = 0), 0)::BIGINT AS not_renting_seconds,
       sum(utilization_rate * span) / sum(span) FILTER (utilization_rate IS NOT NULL) AS avg_utilization
FROM spans GROUP BY ALL
