SELECT station_id, reported_at - to_seconds(gap_seconds) AS previous_report_at,
       reported_at AS noticed_at,
       CASE WHEN moved > 0 THEN 'drop_off' ELSE 'pick_up' END AS visit_type,
       abs(moved) AS bikes_moved, bikes_before, bikes AS bikes_after
FROM movements WHERE by_truck
