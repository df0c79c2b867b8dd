WITH days AS (
    SELECT status_date, station_id, sum(abs(change))::BIGINT AS turnover FROM bike_steps GROUP BY ALL
)
SELECT status_date,
       row_number() OVER (PARTITION BY status_date ORDER BY turnover DESC, station_id)::INTEGER AS place,
       station_id, name, turnover
FROM days LEFT JOIN directory USING (station_id)
QUALIFY place <= 10
