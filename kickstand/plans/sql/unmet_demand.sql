WITH rated AS (
    SELECT *, renting_before IS DISTINCT FROM 0 AND least(bikes_before, docks_before) >= 0
              AND greatest(bikes_before, docks_before) > 0 AS served,
           served AND bikes_before = 0 AS was_empty, served AND docks_before = 0 AS was_full,
           CASE WHEN served AND NOT was_empty THEN if(by_truck, 0, greatest(-moved, 0)) END AS taken,
           CASE WHEN served AND NOT was_full THEN if(by_truck, 0, greatest(moved, 0)) END AS brought,
           sum(taken) OVER usual / sum(gap_seconds) FILTER (taken IS NOT NULL) OVER usual AS pickup_rate,
           sum(brought) OVER usual / sum(gap_seconds) FILTER (brought IS NOT NULL) OVER usual AS return_rate
    FROM movements
    WINDOW usual AS (PARTITION BY station_id, status_hour)
)
SELECT station_id,
       coalesce(sum(taken), 0)::BIGINT AS pickups,
       coalesce(sum(gap_seconds) FILTER (was_empty), 0)::BIGINT AS empty_seconds,
       coalesce(sum(gap_seconds * pickup_rate) FILTER (was_empty), 0) AS missed_pickups,
       coalesce(sum(brought), 0)::BIGINT AS "returns",
       coalesce(sum(gap_seconds) FILTER (was_full), 0)::BIGINT AS full_seconds,
       coalesce(sum(gap_seconds * return_rate) FILTER (was_full), 0) AS missed_returns,
       coalesce(sum(gap_seconds) FILTER (NOT served), 0)::BIGINT AS out_of_service_seconds
FROM rated GROUP BY ALL
