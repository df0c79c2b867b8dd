WITH named AS (
    SELECT source, msg_offset, received_at, unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS kind, generate_subscripts(json_keys(record), 1) AS place
    FROM messages
),
fields AS (
    SELECT * FROM named
    QUALIFY row_number() OVER (PARTITION BY source, msg_offset, field_name ORDER BY place DESC) = 1
),
declared_fields AS (
    SELECT 'station_status' AS source, column_name FROM (DESCRIBE status_archive)
    UNION ALL SELECT 'station_information', column_name FROM (DESCRIBE info_archive)
    UNION ALL SELECT 'weather_data', column_name FROM (DESCRIBE weather_archive)
)
SELECT f.source, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, make_timestamp(epoch_us(min(received_at))) AS first_seen,
       make_timestamp(epoch_us(max(received_at))) AS last_seen, column_name IS NOT NULL AS declared
FROM fields f LEFT JOIN declared_fields d
    ON f.source = d.source AND field_name = column_name AND column_name NOT IN ('msg_offset', 'received_at')
GROUP BY ALL
