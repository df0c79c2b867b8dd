WITH training AS (
    SELECT [lead(temperature) OVER station, lead(wind_speed) OVER station, lead(cloudiness) OVER station,
            status_hour, capacity] AS features
    FROM station_days JOIN directory USING (station_id) JOIN daily_conditions USING (status_date)
    WINDOW station AS (PARTITION BY station_id ORDER BY status_date)
    QUALIFY lead(utilization_rate) OVER station IS NOT NULL AND list_count(features) = 5
),
arriving AS (
    SELECT [temperature, wind_speed, cloudiness, status_hour, capacity] AS features
    FROM topic_readings LEFT JOIN directory USING (station_id) LEFT JOIN topic_conditions USING (status_date)
),
numbers AS (
    SELECT live, unnest(features) AS x,
           unnest(['temperature', 'wind_speed', 'cloudiness', 'hour_of_day', 'capacity']) AS feature
    FROM (SELECT false AS live, * FROM training UNION ALL SELECT true, * FROM arriving)
),
ranked AS (
    SELECT *, count(x) FILTER (NOT live) OVER so_far / nullif(count(x) FILTER (NOT live) OVER whole, 0)
              - count(x) FILTER (live) OVER so_far / nullif(count(x) FILTER (live) OVER whole, 0) AS gap,
           x < min(x) FILTER (NOT live) OVER whole OR x > max(x) FILTER (NOT live) OVER whole AS outside
    FROM numbers WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(x) FILTER (NOT live) AS train_values, count(x) FILTER (live) AS live_values,
       count(*) FILTER (live AND x IS NULL) AS live_nulls,
       count(*) FILTER (live AND outside) AS outside_range,
       avg(x) FILTER (NOT live) AS train_mean, avg(x) FILTER (live) AS live_mean,
       max(abs(gap)) AS distance
FROM ranked GROUP BY ALL
