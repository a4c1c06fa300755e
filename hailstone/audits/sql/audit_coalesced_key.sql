-- uses: stage_trips
SELECT source_file, column_name,
       ifnull(MAP {'passenger_count': 1, 'rate_code_id': 99}[column_name], 0)::BIGINT AS default_value,
       count(*) - count(value) AS null_rows,
       count(*) FILTER (value = ifnull(MAP {'passenger_count': 1, 'rate_code_id': 99}[column_name], 0))
           AS default_rows,
       null_rows > 0 AND default_rows > 0 AS collides
FROM stage_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    vendor_id, passenger_count, rate_code_id, payment_type_id, pickup_location_id, dropoff_location_id))
GROUP BY source_file, column_name
