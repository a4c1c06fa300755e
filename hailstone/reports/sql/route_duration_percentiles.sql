-- uses: fct_trips
SELECT * EXCLUDE (minutes), minutes[(50 * trip_count + 99) // 100] AS p50_minutes,
       minutes[(90 * trip_count + 99) // 100] AS p90_minutes, minutes[(95 * trip_count + 99) // 100] AS p95_minutes,
       p95_minutes / p50_minutes AS delay_ratio
FROM (
    SELECT pickup_location_id, dropoff_location_id, isodow(pickup_date) > 5 AS is_weekend, count(*) AS trip_count,
           list_sort(list(trip_duration_minutes)) AS minutes
    FROM fct_trips
    WHERE trip_duration_minutes > 0 AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
