SELECT msg_offset, location_name, "timestamp", longitude, latitude, cloudiness, precipitation,
       wind_speed, temperature, hour(observed_at)::INTEGER AS weather_hour, weather_date
FROM weather_rows WHERE origin = 'topic'
