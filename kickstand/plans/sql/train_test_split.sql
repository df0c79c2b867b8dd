SELECT station_id, last_updated,
       ('0x' || md5(station_id || '|' || last_updated)[:8])::BIGINT % 10 >= 8 AS is_test
FROM reports
