SELECT station_id, status_date, i.msg_offset AS info_offset, name,
       lead(c.temperature) OVER station AS temperature, lead(c.wind_speed) OVER station AS wind_speed,
       lead(c.cloudiness) OVER station AS cloudiness, status_hour AS hour_of_day,
       (dayofweek(status_date) + 1)::INTEGER AS day_of_week, capacity,
       lead(d.utilization_rate) OVER station AS utilization_rate
FROM topic_days d JOIN topic_info i USING (station_id) JOIN topic_conditions c USING (status_date)
WINDOW station AS (PARTITION BY station_id ORDER BY status_date, i.msg_offset)
QUALIFY lead(d.utilization_rate) OVER station IS NOT NULL
