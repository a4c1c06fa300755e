SELECT * FROM yellow_trips ANTI JOIN trips_incoming USING (filename)
UNION ALL BY NAME
SELECT * FROM trips_incoming
