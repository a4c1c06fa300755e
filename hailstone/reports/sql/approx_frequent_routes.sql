-- uses: fct_trips
SELECT pickup_location_id, dropoff_location_id, pickup_hour, count(*) AS estimated_trips,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM fct_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id, pickup_hour
QUALIFY 2000 * estimated_trips >= total_trips
