WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_reported)
              - row_number() OVER (PARTITION BY station_id, bikes, docks, is_renting, is_returning
                                   ORDER BY last_reported) AS run
    FROM reports
)
SELECT station_id, min(last_reported) AS first_reported, max(last_reported) AS last_reported,
       num_bikes_available, num_docks_available, is_renting, is_returning, count(*) AS reports
FROM numbered
GROUP BY station_id, num_bikes_available, num_docks_available, is_renting, is_returning, run
