-- uses: fct_trips
SELECT pickup_date, pickup_location_id, pickup_zone_name AS zone_name, pickup_borough AS borough,
       count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare_amount,
       avg(trip_distance_miles) AS avg_trip_distance_miles,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes,
       avg(tip_percentage) AS avg_tip_percentage
FROM fct_trips
GROUP BY ALL
