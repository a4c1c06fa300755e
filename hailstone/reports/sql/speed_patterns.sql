-- uses: fct_trips
SELECT isodow(pickup_date) > 5 AS is_weekend, pickup_hour, count(*) AS trip_count,
       avg(average_speed_mph) AS avg_speed_mph, median(average_speed_mph) AS median_speed_mph,
       60 * sum(trip_distance_miles) / sum(trip_duration_minutes) AS overall_speed_mph
FROM fct_trips
WHERE average_speed_mph IS NOT NULL
GROUP BY ALL
