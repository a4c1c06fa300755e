-- uses: fct_trips, dim_dates
SELECT iso_day_of_week, day_name, is_weekend, pickup_hour, count(*) AS trip_count,
       avg(total_amount) AS avg_total_amount,
       avg(trip_distance_miles) AS avg_trip_distance_miles,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes
FROM fct_trips JOIN dim_dates ON date_day = pickup_date
GROUP BY ALL
