SELECT status_date, avg(rate) AS average_docking_station_utilisation,
       max(rate) AS max_docking_station_utilisation, min(rate) AS min_docking_station_utilisation,
       stddev_samp(rate) AS std_dev_docking_station_utilisation
FROM (SELECT station_id, status_date, utilization_rate AS rate FROM topic_days)
JOIN topic_info USING (station_id) JOIN topic_conditions USING (status_date)
GROUP BY ALL
