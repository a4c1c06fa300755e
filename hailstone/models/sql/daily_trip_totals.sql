-- uses: fct_trips
SELECT pickup_date, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(trip_distance_miles) AS avg_trip_distance_miles,
       avg(tip_percentage) AS avg_tip_percentage
FROM fct_trips
GROUP BY ALL
