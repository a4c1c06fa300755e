-- uses: validated_trips
SELECT t.* EXCLUDE (seconds),
       origin.borough AS pickup_borough, origin.zone_name AS pickup_zone_name,
       destination.borough AS dropoff_borough, destination.zone_name AS dropoff_zone_name,
       seconds / 60 AS trip_duration_minutes,
       CASE WHEN seconds > 0 THEN trip_distance_miles / (seconds / 3600) END AS average_speed_mph,
       CASE WHEN fare_amount > 0 THEN round(tip_amount::DOUBLE / fare_amount::DOUBLE * 100 * 100) / 100 END
           AS tip_percentage
FROM (SELECT *, epoch(date_trunc('second', dropoff_at)) - epoch(date_trunc('second', pickup_at)) AS seconds
      FROM validated_trips) t
LEFT JOIN zone_lookup origin ON origin.locationid = t.pickup_location_id
LEFT JOIN zone_lookup destination ON destination.locationid = t.dropoff_location_id
