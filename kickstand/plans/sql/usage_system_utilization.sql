SELECT avg(utilization_rate) AS avg_utilization_rate, max(utilization_rate) AS max_utilization_rate,
       min(utilization_rate) AS min_utilization_rate, avg(temperature) AS avg_temperature,
       avg(wind_speed) AS avg_wind_speed, avg(cloudiness) AS avg_cloudiness
FROM topic_status JOIN topic_weather ON status_date = weather_date
