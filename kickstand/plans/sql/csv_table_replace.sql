SELECT msg_offset, station_id, name, lat, lon, capacity FROM info_archive
