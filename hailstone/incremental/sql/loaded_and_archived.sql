SELECT * FROM yellow_trips UNION ALL BY NAME SELECT * FROM trips_archive
