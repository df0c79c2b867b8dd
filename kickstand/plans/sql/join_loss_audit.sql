WITH partners AS (
    SELECT status_date, station_id,
           (SELECT count(*) FROM info_archive i WHERE i.station_id = s.station_id) AS descriptions,
           (SELECT count(*) FROM archived_weather WHERE weather_date = status_date) AS weather_polls
    FROM archived_status s WHERE status_date IS NOT NULL
)
SELECT status_date, count(*) AS readings, count(*) FILTER (station_id IS NULL) AS without_id,
       count(station_id) FILTER (descriptions = 0) AS without_info,
       max(weather_polls) AS weather_rows, sum(descriptions * weather_polls)::BIGINT AS joined_rows
FROM partners GROUP BY ALL
