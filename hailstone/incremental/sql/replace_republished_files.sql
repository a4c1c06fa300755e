-- uses: fct_trips
-- uses: fct_trips over republished
WITH compared AS (
    SELECT trip_id, CASE WHEN was.trip_id IS NULL THEN 'added' WHEN now.trip_id IS NULL THEN 'removed'
                         ELSE 'changed' END AS change_type,
           to_json(was) AS old_row, to_json(now) AS new_row,
           ifnull(now.pickup_date, was.pickup_date) AS pickup_date,
           ifnull(now.pickup_location_id, was.pickup_location_id) AS pickup_location_id,
           ifnull(now.total_amount, was.total_amount) AS total_amount
    FROM fct_trips was FULL JOIN fct_trips_over_republished now USING (trip_id)
    WHERE was IS DISTINCT FROM now
)
SELECT trip_id, change_type,
       CASE WHEN change_type = 'changed' THEN array_to_string(
           [name FOR name IN list_sort(json_keys(old_row)) IF (old_row ->> name) IS DISTINCT FROM (new_row ->> name)],
           ',') END AS changed_columns,
       pickup_date, pickup_location_id, total_amount
FROM compared
