-- uses: stage_trips
WITH cells AS (
    SELECT source_file, column_name, if(isfinite(number::DOUBLE), number::DOUBLE, NULL) AS value,
           if(value IS NOT NULL, (value, TRY_CAST(number AS BIGINT)), NULL) AS exact
    FROM (SELECT COLUMNS(*)::TEXT
          FROM (SELECT source_file, vendor_id, passenger_count, trip_distance_miles, rate_code_id,
                       pickup_location_id, dropoff_location_id, payment_type_id,
                       fare_amount, extra_amount, mta_tax_amount, tip_amount, tolls_amount,
                       improvement_surcharge_amount, congestion_surcharge_amount, airport_fee_amount, total_amount
                FROM stage_trips))
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
       count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
       count(DISTINCT exact) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY ALL
