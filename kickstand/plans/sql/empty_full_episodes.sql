WITH labelled AS (
    SELECT station_id, reported_at,
           CASE WHEN is_renting = 0 THEN 'closed' WHEN bikes = 0 THEN 'empty'
                WHEN docks = 0 THEN 'full' END AS episode_type,
           lead(reported_at) OVER station AS next_report,
           row_number() OVER station
               - row_number() OVER (PARTITION BY station_id, episode_type ORDER BY reported_at) AS run
    FROM reports WHERE is_renting IS NOT NULL AND bikes IS NOT NULL AND docks IS NOT NULL
    WINDOW station AS (PARTITION BY station_id ORDER BY reported_at)
)
SELECT station_id, min(reported_at) AS started_at, episode_type,
       arg_max_null(next_report, reported_at) AS ended_at,
       date_diff('second', started_at, ended_at) AS duration_seconds, count(*) AS reports
FROM labelled WHERE episode_type IS NOT NULL GROUP BY station_id, episode_type, run
