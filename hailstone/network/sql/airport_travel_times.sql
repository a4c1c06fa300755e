-- uses: fct_trips, dim_zones
WITH RECURSIVE hops AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS destination,
           round(60 * list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2])::BIGINT AS seconds
    FROM fct_trips
    WHERE trip_duration_minutes > 0 AND origin <> destination
      AND origin IN (SELECT location_id FROM dim_zones) AND destination IN (SELECT location_id FROM dim_zones)
    GROUP BY ALL HAVING count(*) >= 3
), best(airport_id, location_id, path) USING KEY (airport_id, location_id) AS (
    SELECT location_id, location_id, [0, 0]::BIGINT[] FROM dim_zones WHERE is_airport
    UNION ALL
    SELECT best.airport_id, destination, min([best.path[1] + seconds, best.path[2] + 1])
    FROM best
    JOIN hops ON origin = best.location_id
    LEFT JOIN recurring.best known ON known.airport_id = best.airport_id AND known.location_id = destination
    WHERE known.path IS NULL OR [best.path[1] + seconds, best.path[2] + 1] < known.path
    GROUP BY ALL
)
SELECT airport_id, location_id, path[1] AS travel_seconds, path[2]::INTEGER AS legs, seconds AS direct_seconds
FROM best LEFT JOIN hops ON origin = airport_id AND destination = location_id
