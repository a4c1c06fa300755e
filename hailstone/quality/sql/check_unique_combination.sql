-- uses: stage_trips
SELECT vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, count(*) AS row_count,
       count(DISTINCT total_amount) AS distinct_totals
FROM stage_trips
GROUP BY ALL
HAVING row_count > 1
