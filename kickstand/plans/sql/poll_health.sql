WITH delivered AS (
    SELECT source, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, http_status,
           coalesce(CASE WHEN source = 'weather_data'
                         THEN (json_type(answer, '$.current_weather') = 'OBJECT')::BIGINT
                         ELSE json_array_length(answer, '$.data.stations')::BIGINT END, 0) AS found
    FROM polls
)
SELECT source, hour_start, count(*) AS polls, count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status >= 400) AS http_errors,
       count(*) FILTER (http_status < 400 AND found = 0) AS unusable,
       count(*) FILTER (found > 0) AS usable, sum(found)::BIGINT AS records
FROM delivered GROUP BY ALL
