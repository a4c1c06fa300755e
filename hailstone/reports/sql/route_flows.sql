-- uses: fct_trips
WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, pickup_borough, dropoff_borough, count(*) AS trip_count,
           sum(total_amount) AS total_revenue, avg(trip_duration_minutes) AS avg_trip_duration_minutes
    FROM fct_trips GROUP BY ALL
)
SELECT r.*, r.trip_count / sum(r.trip_count) OVER (PARTITION BY r.pickup_location_id) AS origin_share,
       (rank() OVER (PARTITION BY r.pickup_location_id ORDER BY r.trip_count DESC))::INTEGER AS destination_rank,
       ifnull(back.trip_count, 0) AS return_trips
FROM routes r
LEFT JOIN routes back ON back.pickup_location_id IS NOT DISTINCT FROM r.dropoff_location_id
                     AND back.dropoff_location_id IS NOT DISTINCT FROM r.pickup_location_id
