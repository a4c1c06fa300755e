-- A trip was updated if its survivor among all records isn't the one among the loaded records.
-- uses: validated_trips
-- uses: validated_trips over loaded_and_incoming
WITH earlier AS (SELECT * EXCLUDE (_loaded_at) FROM validated_trips),
     later AS (SELECT * EXCLUDE (_loaded_at) FROM validated_trips_over_loaded_and_incoming)
SELECT later.*, CASE WHEN earlier.trip_id IS NULL THEN 'inserted' WHEN later IS DISTINCT FROM earlier THEN 'updated'
                     ELSE 'kept' END AS merge_action
FROM later LEFT JOIN earlier ON earlier.trip_id = later.trip_id
