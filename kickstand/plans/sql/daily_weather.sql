SELECT weather_date, count(*) AS polls, avg(temperature) AS avg_temperature,
       avg(wind_speed) AS avg_wind_speed, avg(cloudiness) AS avg_cloudiness,
       max(precipitation) AS max_precipitation
FROM archived_weather GROUP BY ALL
