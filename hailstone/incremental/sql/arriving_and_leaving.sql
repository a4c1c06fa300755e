SELECT * FROM yellow_trips SEMI JOIN trips_incoming USING (filename)
UNION ALL BY NAME
SELECT * FROM trips_incoming
