-- uses: stage_trips
SELECT unnest([entry.key FOR entry IN map_entries(MAP {
           'pickup_at': pickup_at IS NULL, 'dropoff_at': dropoff_at IS NULL,
           'pickup_location_id': pickup_location_id IS NULL, 'dropoff_location_id': dropoff_location_id IS NULL,
           'total_amount': total_amount IS NULL}) IF entry.value]) AS column_name,
       source_file, vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, total_amount
FROM stage_trips
