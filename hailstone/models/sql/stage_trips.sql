-- uses: raw_trips
WITH in_cents AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, filename, _loaded_at,
           (round(nullif(COLUMNS(['fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                                  'improvement_surcharge', 'congestion_surcharge', 'airport_fee', 'total_amount']),
                         'NaN'::DOUBLE) * 100)::BIGINT * 0.01)::DECIMAL(10, 2)
    FROM raw_trips
)
SELECT vendorid::INTEGER AS vendor_id,
       ifnull(MAP {1.0::DOUBLE: 'Creative Mobile Technologies', 2: 'Curb Mobility', 6: 'Myle Technologies',
                   7: 'Helix'}[vendorid], 'Unknown') AS vendor_name,
       tpep_pickup_datetime AS pickup_at,
       tpep_dropoff_datetime AS dropoff_at,
       round_even(passenger_count::DOUBLE, 0)::INTEGER AS passenger_count,
       trip_distance AS trip_distance_miles,
       round_even(ratecodeid::DOUBLE, 0)::INTEGER AS rate_code_id,
       ifnull(MAP {1.0::DOUBLE: 'Standard rate', 2: 'JFK', 3: 'Newark', 4: 'Nassau or Westchester',
                   5: 'Negotiated fare', 6: 'Group ride'}[ratecodeid], 'Unknown') AS rate_code_description,
       store_and_fwd_flag IS NOT DISTINCT FROM 'Y' AS is_store_and_forward,
       pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id,
       payment_type::INTEGER AS payment_type_id,
       ifnull(MAP {0.0::DOUBLE: 'Flex fare', 1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute',
                   6: 'Voided trip'}[payment_type], 'Unknown') AS payment_type_description,
       fare_amount, extra AS extra_amount, mta_tax AS mta_tax_amount, tip_amount, tolls_amount,
       improvement_surcharge AS improvement_surcharge_amount,
       congestion_surcharge AS congestion_surcharge_amount, airport_fee AS airport_fee_amount, total_amount,
       filename AS source_file, _loaded_at
FROM in_cents
