SELECT status_date, count(*) AS stations,
       count(*) FILTER (is_installed = 1 AND is_renting = 1 AND is_returning = 1) AS in_service,
       count(*) FILTER (eightd_has_available_keys) AS with_keys,
       sum(num_bikes_available)::BIGINT AS bikes, sum(num_ebikes_available)::BIGINT AS ebikes,
       sum(num_bikes_disabled)::BIGINT AS disabled_bikes,
       sum(num_docks_disabled)::BIGINT AS disabled_docks,
       sum(num_ebikes_available) / nullif(sum(num_bikes_available), 0) AS electric_share
FROM station_days GROUP BY ALL
