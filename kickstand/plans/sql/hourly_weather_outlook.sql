WITH entries AS (
    SELECT location_name, poll_id,
           generate_subscripts(json_extract(answer, '$.hourly.time[*]'), 1) AS place,
           unnest(json_extract_string(answer, '$.hourly.time[*]')) AS time_text,
           unnest(json_extract(answer, '$.hourly.precipitation[*]')) AS rain,
           unnest(json_extract(answer, '$.hourly.cloudcover[*]')) AS clouds
    FROM polls WHERE source = 'weather_data'
)
SELECT location_name, try_strptime(time_text, '%Y-%m-%dT%H:%M') AS hour_start,
       count(*) OVER (PARTITION BY location_name, time_text) AS entries, poll_id,
       try_cast(rain::VARCHAR AS DOUBLE) AS precipitation,
       try_cast(regexp_extract(clouds, '^-?\d+$') AS INTEGER) AS cloudiness
FROM entries WHERE length(time_text) = 16 AND hour_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_name, time_text ORDER BY poll_id DESC, place DESC) = 1
