-- Structs compare field by field, with nulls last.
-- uses: judged_records
SELECT DISTINCT ON (trip_id) * EXCLUDE (failed, is_valid)
FROM judged_records
WHERE is_valid
ORDER BY trip_id,
         (source_file, passenger_count, trip_distance_miles, rate_code_id, payment_type_id,
          is_store_and_forward, fare_amount, extra_amount, mta_tax_amount, tip_amount, tolls_amount,
          improvement_surcharge_amount, congestion_surcharge_amount, airport_fee_amount)
