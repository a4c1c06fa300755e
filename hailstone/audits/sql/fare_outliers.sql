-- uses: fct_trips
WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS route_trips,
           list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1_fare,
           list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3_fare
    FROM fct_trips GROUP BY ALL HAVING route_trips >= 10
)
SELECT trip_id, pickup_location_id, dropoff_location_id, fare_amount, route_trips, q1_fare, q3_fare,
       if(fare_amount > q3_fare, 'high', 'low') AS side
FROM fct_trips JOIN routes USING (pickup_location_id, dropoff_location_id)
WHERE greatest(fare_amount - q3_fare, q1_fare - fare_amount) > 3 * greatest(q3_fare - q1_fare, 1)
