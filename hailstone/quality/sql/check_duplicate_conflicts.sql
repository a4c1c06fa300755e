-- uses: duplicate_groups
SELECT * FROM duplicate_groups
WHERE greatest(passenger_count_variants, trip_distance_variants, fare_amount_variants, tip_amount_variants) > 1
