-- uses: judged_records, dim_dates
WITH conflicts AS (
    SELECT source_file FROM judged_records
    GROUP BY source_file, trip_id
    HAVING greatest(count(DISTINCT [passenger_count]), count(DISTINCT trip_distance_miles),
                    count(DISTINCT fare_amount), count(DISTINCT tip_amount)) > 1
), marked AS (
    SELECT *, pickup_location_id NOT IN (SELECT locationid FROM zone_lookup)
              OR dropoff_location_id NOT IN (SELECT locationid FROM zone_lookup)
              OR pickup_at::DATE NOT IN (SELECT date_day FROM dim_dates) AS is_orphan
    FROM judged_records
), files AS (
    SELECT source_file, count(*) AS raw_rows,
           count(*) FILTER (pickup_at IS NULL OR dropoff_at IS NULL OR pickup_location_id IS NULL
                            OR dropoff_location_id IS NULL OR total_amount IS NULL) AS null_rows,
           count(DISTINCT trip_id) FILTER (is_valid) AS fact_rows,
           count(DISTINCT trip_id) FILTER (is_valid AND is_orphan) AS orphan_trips,
           (SELECT count(*) FROM conflicts c WHERE c.source_file = marked.source_file) AS conflict_groups
    FROM marked GROUP BY source_file
)
SELECT *, CASE WHEN null_rows > 0 OR orphan_trips > 0 THEN 'error' WHEN conflict_groups > 0 THEN 'warn'
               ELSE 'pass' END AS verdict
FROM files
