-- Relations that the statements in this folder build on. All times are UTC.
WITH
messages AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(message) THEN
                  CASE WHEN json_type(message) = 'OBJECT' THEN message::JSON END END AS record
    FROM (
        SELECT *, try(decode(value)) AS message
        FROM (          SELECT 'station_status' AS source, * FROM status_topic
              UNION ALL SELECT 'station_information', * FROM info_topic
              UNION ALL SELECT 'weather_data', * FROM weather_topic))
),
polls AS NOT MATERIALIZED (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body::JSON END AS answer
    FROM (                  SELECT 'station_status' AS source, * FROM status_responses
          UNION ALL BY NAME SELECT 'station_information' AS source, * FROM info_responses
          UNION ALL BY NAME SELECT 'weather_data' AS source, * FROM weather_responses)
),
listed_stations AS NOT MATERIALIZED (
    SELECT source, poll_id, area_id, unnest(stations) AS record,
           (generate_subscripts(stations, 1) - 1)::INTEGER AS list_index
    FROM (SELECT *, json_extract(answer, '$.data.stations[*]') AS stations FROM polls)
),
-- Topic messages have a msg_offset; the stations listed in a response have a poll_id.
records AS NOT MATERIALIZED (
    SELECT * FROM messages UNION ALL BY NAME SELECT * FROM listed_stations
),
status_records AS (
    SELECT msg_offset, received_at, poll_id, list_index, station_id, eightd_has_available_keys,
           try_cast(regexp_extract(COLUMNS('^(?:num|is)_.*'), '^-?\d+$') AS INTEGER) AS "\0",
           CASE WHEN seconds BETWEEN 0 AND 253402300799 THEN seconds END AS last_reported
    FROM (
        SELECT *, record ->> 'station_id' AS station_id,
               record -> 'num_docks_available' AS num_docks_available,
               record -> 'num_ebikes_available' AS num_ebikes_available,
               record -> 'num_bikes_available' AS num_bikes_available,
               record -> 'num_bikes_disabled' AS num_bikes_disabled,
               record -> 'is_renting' AS is_renting,
               record -> 'num_docks_disabled' AS num_docks_disabled,
               CASE (record -> 'eightd_has_available_keys')::VARCHAR
                   WHEN 'true' THEN true WHEN 'false' THEN false END AS eightd_has_available_keys,
               try_cast(regexp_extract(record -> 'last_reported', '^-?\d+$') AS BIGINT) AS seconds,
               record -> 'is_installed' AS is_installed,
               record -> 'is_returning' AS is_returning
        FROM records WHERE source = 'station_status')
),
info_records AS (
    SELECT * REPLACE (CASE WHEN isfinite(lat) THEN lat END AS lat,
                      CASE WHEN isfinite(lon) THEN lon END AS lon)
    FROM (
        SELECT msg_offset, poll_id, area_id, list_index,
               record ->> 'station_id' AS station_id, record ->> 'name' AS name,
               try_cast((record -> 'lat')::VARCHAR AS FLOAT) AS lat,
               try_cast((record -> 'lon')::VARCHAR AS FLOAT) AS lon,
               try_cast(regexp_extract(record -> 'capacity', '^-?\d+$') AS INTEGER) AS capacity
        FROM records WHERE source = 'station_information')
),
weather_records AS (
    SELECT msg_offset, location_name, "timestamp", cloudiness,
           CASE WHEN isfinite(COLUMNS('^any_(.*)')) THEN COLUMNS('^any_(.*)') END AS "\1"
    FROM (
        SELECT msg_offset, record ->> 'location_name' AS location_name,
               record ->> 'timestamp' AS "timestamp",
               try_cast((record -> 'longitude')::VARCHAR AS FLOAT) AS any_longitude,
               try_cast((record -> 'latitude')::VARCHAR AS FLOAT) AS any_latitude,
               try_cast(regexp_extract(record -> 'cloudiness', '^-?\d+$') AS INTEGER) AS cloudiness,
               try_cast((record -> 'precipitation')::VARCHAR AS FLOAT) AS any_precipitation,
               try_cast((record -> 'wind_speed')::VARCHAR AS FLOAT) AS any_wind_speed,
               try_cast((record -> 'temperature')::VARCHAR AS FLOAT) AS any_temperature
        FROM messages WHERE source = 'weather_data')
),
status_rows AS NOT MATERIALIZED (
    SELECT *, num_bikes_available AS bikes, num_docks_available AS docks,
           bikes::DOUBLE / nullif(bikes::BIGINT + docks, 0) AS utilization_rate,
           make_timestamp(last_reported * 1000000) AS reported_at,
           strftime(reported_at, '%Y-%m-%d %H:%M:%S') AS last_updated,
           reported_at::DATE AS status_date, hour(reported_at)::INTEGER AS status_hour,
           date_trunc('hour', reported_at) AS hour_start,
           make_timestamp(epoch_us(received_at)) AS arrived_at
    FROM (
        SELECT 'archive' AS origin, * REPLACE (
            CASE WHEN last_reported BETWEEN 0 AND 253402300799 THEN last_reported END AS last_reported)
        FROM status_archive
        UNION ALL BY NAME SELECT 'topic' AS origin, * FROM status_records WHERE poll_id IS NULL
        UNION ALL BY NAME SELECT 'response' AS origin, * FROM status_records WHERE poll_id IS NOT NULL)
),
weather_rows AS NOT MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT\d\d:\d\d')
                   THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M') END AS observed_at,
           observed_at::DATE AS weather_date
    FROM (                  SELECT 'archive' AS origin, * FROM weather_archive
          UNION ALL BY NAME SELECT 'topic' AS origin, * FROM weather_records)
),
topic_status AS (SELECT * FROM status_rows WHERE origin = 'topic'),
topic_readings AS (SELECT * FROM topic_status WHERE station_id IS NOT NULL AND last_reported IS NOT NULL),
topic_days AS (
    SELECT * FROM topic_readings
    QUALIFY row_number() OVER (
        PARTITION BY station_id, status_date ORDER BY last_reported DESC, msg_offset DESC) = 1
),
topic_info AS (SELECT * FROM info_records WHERE poll_id IS NULL),
topic_weather AS (SELECT * FROM weather_rows WHERE origin = 'topic' AND observed_at IS NOT NULL),
topic_conditions AS (
    SELECT weather_date AS status_date, avg(temperature) AS temperature,
           avg(wind_speed) AS wind_speed, avg(cloudiness) AS cloudiness
    FROM topic_weather GROUP BY ALL
),
archived_status AS (SELECT * FROM status_rows WHERE origin = 'archive'),
readings AS (SELECT * FROM archived_status WHERE station_id IS NOT NULL AND last_reported IS NOT NULL),
reports AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY msg_offset DESC) = 1
),
station_hours AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY station_id, hour_start ORDER BY last_reported DESC) = 1
),
station_days AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY station_id, status_date ORDER BY last_reported DESC) = 1
),
bike_steps AS (
    SELECT *, bikes::BIGINT - lag(bikes) OVER station AS change,
           last_reported - lag(last_reported) OVER station AS gap_seconds
    FROM reports WHERE bikes IS NOT NULL
    WINDOW station AS (PARTITION BY station_id ORDER BY last_reported)
    QUALIFY change IS NOT NULL
),
-- What has moved is the middle one of no change, the rise in bikes and the fall in docks.
movements AS (
    SELECT *, list_sort([0, bikes::BIGINT - bikes_before, docks_before::BIGINT - docks])[2] AS moved,
           abs(moved) >= 8 AND abs(moved) * 100 >= (bikes::BIGINT + docks) * 30 AS by_truck
    FROM (
        SELECT *, lag(bikes) OVER station AS bikes_before, lag(docks) OVER station AS docks_before,
               lag(is_renting) OVER station AS renting_before,
               last_reported - lag(last_reported) OVER station AS gap_seconds
        FROM reports WHERE bikes IS NOT NULL AND docks IS NOT NULL
        WINDOW station AS (PARTITION BY station_id ORDER BY last_reported))
    WHERE gap_seconds <= 7200
),
directory AS (
    SELECT station_id, msg_offset, name, lat, lon, capacity
    FROM info_archive WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY msg_offset DESC) = 1
),
current_reports AS (
    SELECT *, (SELECT epoch_us(max(received_at)) // 1000000 FROM status_archive) - last_reported AS age_seconds
    FROM reports WHERE age_seconds >= 0
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY last_reported DESC) = 1
),
stock AS (
    SELECT station_id, age_seconds, bikes, docks, capacity,
           CASE WHEN age_seconds > 10800 THEN 'stale'
                WHEN (is_renting = 1 AND bikes >= 0 AND docks >= 0 AND utilization_rate IS NOT NULL)
                     IS NOT TRUE THEN 'out_of_service'
                WHEN coalesce(capacity, 0) <= 0 THEN 'unknown_capacity'
                WHEN bikes > capacity OR docks > capacity THEN 'over_capacity' END AS doubt
    FROM current_reports LEFT JOIN directory USING (station_id)
),
positioned AS (
    SELECT station_id, capacity, lat::DOUBLE AS lat, lon::DOUBLE AS lon FROM directory
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
),
-- Stations within 0.01 degrees of latitude, which takes in all those within 1,100 metres.
distances AS (
    SELECT a.station_id, b.station_id AS neighbor_id,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
           ))) AS metres
    FROM positioned a JOIN positioned b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE a.station_id <> b.station_id
),
archived_weather AS (SELECT * FROM weather_rows WHERE origin = 'archive' AND observed_at IS NOT NULL),
observations AS (
    SELECT *, date_trunc('hour', observed_at) AS hour_start FROM archived_weather
    QUALIFY row_number() OVER (PARTITION BY observed_at ORDER BY msg_offset DESC) = 1
),
hour_weather AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY observed_at DESC) = 1
),
daily_conditions AS (
    SELECT weather_date AS status_date, avg(temperature) AS temperature,
           avg(wind_speed) AS wind_speed, avg(cloudiness) AS cloudiness
    FROM archived_weather GROUP BY ALL
)
