-- The records that staging reads. Definitions over other deliveries replace this one.
SELECT * FROM yellow_trips
