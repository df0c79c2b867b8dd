SELECT station_id, status_date,
       (SELECT max(name) FROM topic_info i WHERE i.station_id = r.station_id) AS name,
       count(*) AS readings, count(*) FILTER (num_ebikes_available > 0) AS ebike_readings,
       max(num_ebikes_available) AS max_ebikes,
       (SELECT max(precipitation) FROM topic_weather WHERE weather_date = status_date) AS max_precipitation
FROM topic_readings r GROUP BY station_id, status_date
