WITH decoded AS (
    SELECT 'station_status' AS source, msg_offset, station_id IS NULL OR last_reported IS NULL AS keyless,
           ['num_docks_available', 'num_ebikes_available', 'num_bikes_available', 'num_bikes_disabled',
            'is_renting', 'num_docks_disabled', 'eightd_has_available_keys', 'is_installed',
            'is_returning'] AS typed_fields,
           to_json(topic_status) AS accepted
    FROM topic_status
    UNION ALL
    SELECT 'station_information', msg_offset, station_id IS NULL, ['lat', 'lon', 'capacity'],
           to_json(topic_info)
    FROM topic_info
    UNION ALL
    SELECT 'weather_data', msg_offset, observed_at IS NULL,
           ['longitude', 'latitude', 'cloudiness', 'precipitation', 'wind_speed', 'temperature'],
           to_json(weather_rows)
    FROM weather_rows WHERE origin = 'topic'
)
SELECT source, msg_offset,
       CASE WHEN value IS NULL OR regexp_full_match(message, '\s*') THEN 'empty'
            WHEN record IS NULL THEN 'malformed'
            WHEN list_bool_or([(record ->> field) IS NOT NULL AND (accepted ->> field) IS NULL
                               FOR field IN typed_fields]) THEN 'wrong_type'
            WHEN source = 'station_status' AND (record ->> 'last_reported') IS NOT NULL
                 AND try_cast(regexp_extract(record -> 'last_reported', '^-?\d+$') AS BIGINT) IS NULL
                THEN 'wrong_type'
            WHEN keyless THEN 'missing_key' END AS reason,
       message
FROM messages JOIN decoded USING (source, msg_offset)
WHERE reason IS NOT NULL
