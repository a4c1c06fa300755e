-- A null wrapped in a list is counted as a value.
-- uses: stage_trips
SELECT vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, total_amount,
       count(*) AS row_count,
       count(DISTINCT [passenger_count]) AS passenger_count_variants,
       count(DISTINCT trip_distance_miles) AS trip_distance_variants,
       count(DISTINCT fare_amount) AS fare_amount_variants,
       count(DISTINCT tip_amount) AS tip_amount_variants
FROM stage_trips
GROUP BY ALL
HAVING row_count > 1
