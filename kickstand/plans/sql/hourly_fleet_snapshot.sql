WITH totals AS (
    SELECT hour_start, count(*) AS active_stations, sum(bikes)::BIGINT AS total_bikes_available,
           sum(docks)::BIGINT AS total_docks_available,
           sum(bikes) / nullif(sum(bikes) + sum(docks), 0) AS utilization_rate
    FROM station_hours GROUP BY ALL
),
conditions AS (
    SELECT hour_start, avg(temperature) AS avg_temperature, avg(wind_speed) AS avg_wind_speed
    FROM observations GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN conditions USING (hour_start)
