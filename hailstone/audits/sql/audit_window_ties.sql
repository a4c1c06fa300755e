-- uses: judged_records
SELECT trip_id, source_file, count(*) AS tied_rows,
       count(DISTINCT row(passenger_count, trip_distance_miles, rate_code_id, payment_type_id,
                          is_store_and_forward, fare_amount, extra_amount, mta_tax_amount, tip_amount, tolls_amount,
                          improvement_surcharge_amount, congestion_surcharge_amount, airport_fee_amount)) AS variants,
       source_file = min(source_file) OVER (PARTITION BY trip_id) AS decides_survivor
FROM judged_records
WHERE is_valid
GROUP BY trip_id, source_file
QUALIFY variants > 1
