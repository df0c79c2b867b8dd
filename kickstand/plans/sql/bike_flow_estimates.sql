SELECT hour_start, count(*) AS steps, count(DISTINCT station_id) AS stations,
       sum(greatest(change, 0))::BIGINT AS bikes_in, sum(greatest(-change, 0))::BIGINT AS bikes_out,
       bikes_in - bikes_out AS net_flow
FROM bike_steps WHERE gap_seconds <= 7200 GROUP BY hour_start
