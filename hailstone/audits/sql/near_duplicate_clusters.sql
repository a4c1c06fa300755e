-- By brute force: every linked pair, and then every pair that a chain connects.
-- uses: fct_trips
WITH RECURSIVE links AS (
    SELECT a.trip_id, b.trip_id AS other
    FROM fct_trips a
    JOIN fct_trips b
      ON a.total_amount = b.total_amount AND a.trip_distance_miles = b.trip_distance_miles
     AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
     AND a.pickup_location_id IS NOT DISTINCT FROM b.pickup_location_id
     AND a.dropoff_location_id IS NOT DISTINCT FROM b.dropoff_location_id
    WHERE a.trip_id <> b.trip_id
      AND abs(epoch_us(a.pickup_at) - epoch_us(b.pickup_at)) <= 5000000
      AND abs(epoch_us(a.dropoff_at) - epoch_us(b.dropoff_at)) <= 5000000
), connected AS (
    SELECT * FROM links
    UNION
    SELECT connected.trip_id, links.other FROM connected JOIN links ON links.trip_id = connected.other
), clusters AS (
    SELECT connected.trip_id, first(other ORDER BY pickup_at, other) AS cluster_id, count(*) AS cluster_size
    FROM connected JOIN fct_trips ON fct_trips.trip_id = other
    GROUP BY ALL
)
SELECT clusters.*, trip_id <> cluster_id AS is_surplus, pickup_at, total_amount
FROM clusters JOIN fct_trips USING (trip_id)
