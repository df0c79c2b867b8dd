SELECT station_id, last_reported, msg_offset, num_bikes_available, num_docks_available, is_renting,
       CASE WHEN origin = 'archive' THEN 'kept'
            WHEN bool_or(origin = 'archive') OVER report THEN 'replaced' ELSE 'inserted' END AS outcome
FROM (SELECT * FROM readings UNION ALL SELECT * FROM topic_readings)
WINDOW report AS (PARTITION BY station_id, last_reported)
QUALIFY row_number() OVER (report ORDER BY origin = 'topic' DESC, msg_offset DESC) = 1
