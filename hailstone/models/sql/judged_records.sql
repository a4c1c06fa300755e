-- Every staged record with its trip id and the list of rules that it fails.
-- uses: stage_trips
SELECT md5(array_to_string(
           [ifnull(part, '_dbt_utils_surrogate_key_null_')
            FOR part IN [vendor_id::TEXT, pickup_at::TEXT, dropoff_at::TEXT, pickup_location_id::TEXT,
                         dropoff_location_id::TEXT, total_amount::TEXT]], '-')) AS trip_id,
       *,
       [rule.key FOR rule IN map_entries(MAP {
           'order': pickup_at < dropoff_at,
           'floor': year(pickup_at) >= 2020,
           'cutoff': pickup_at::DATE <= DATE '2025-04-30',
           'duration': date_trunc('hour', dropoff_at) < date_trunc('hour', pickup_at) + INTERVAL 24 HOUR,
           'distance': trip_distance_miles > 0 AND trip_distance_miles < 200,
           'amounts': fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0,
           'passengers': passenger_count IS NULL OR passenger_count BETWEEN 1 AND 8
       }) IF rule.value IS NOT TRUE] AS failed,
       len(failed) = 0 AS is_valid
FROM stage_trips
