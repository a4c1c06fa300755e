-- uses: fct_trips
SELECT pickup_date, count(DISTINCT [pickup_location_id]) AS merged_ids, count(DISTINCT trip_id) AS trip_count,
       count(*) FILTER (locationid IS NULL) AS unmatched_trips,
       min(pickup_location_id) AS min_location_id, max(pickup_location_id) AS max_location_id
FROM fct_trips LEFT JOIN zone_draft ON locationid = pickup_location_id
WHERE borough IS NULL
GROUP BY pickup_date
HAVING merged_ids > 1
