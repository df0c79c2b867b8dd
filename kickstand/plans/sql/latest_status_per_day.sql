SELECT status_date, msg_offset, station_id, num_docks_available, num_ebikes_available,
       num_bikes_available, num_bikes_disabled, is_renting, num_docks_disabled,
       eightd_has_available_keys, last_reported, is_installed, is_returning
FROM station_days
