-- uses: fct_trips, dim_zones
SELECT location_id, direction, pickup_date, zone_name, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       ifnull(sum(airport_fee_amount), 0) AS airport_fees, avg(trip_duration_minutes) AS avg_trip_duration_minutes,
       count(*) / max(day_trips) AS share_of_day
FROM (
    SELECT *, unnest(['from', 'to']) AS direction, unnest([pickup_location_id, dropoff_location_id]) AS location_id,
           count(*) OVER (PARTITION BY pickup_date) AS day_trips
    FROM fct_trips
) JOIN dim_zones USING (location_id)
WHERE is_airport
GROUP BY ALL
