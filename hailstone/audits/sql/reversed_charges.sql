-- uses: fct_trips, stage_trips
SELECT t.trip_id, t.pickup_date, t.pickup_location_id, t.total_amount,
       count(*) AS refund_rows, min(r.source_file) AS refund_file
FROM fct_trips t
JOIN stage_trips r
  ON r.total_amount = -t.total_amount AND r.pickup_at = t.pickup_at AND r.dropoff_at = t.dropoff_at
 AND r.vendor_id IS NOT DISTINCT FROM t.vendor_id
 AND r.pickup_location_id IS NOT DISTINCT FROM t.pickup_location_id
 AND r.dropoff_location_id IS NOT DISTINCT FROM t.dropoff_location_id
WHERE r.total_amount < 0
GROUP BY ALL
