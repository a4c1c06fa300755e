-- uses: fct_trips
WITH changes AS (
    SELECT DISTINCT locationid AS location_id,
           CASE WHEN count(d.locationid) OVER (PARTITION BY d.locationid) > 1 THEN 'repeated'
                WHEN d.locationid IS NULL THEN 'removed'
                WHEN z.locationid IS NULL THEN 'added'
                WHEN d.borough IS DISTINCT FROM z.borough THEN 'moved'
                WHEN d.zone_name IS DISTINCT FROM z.zone_name THEN 'renamed'
                WHEN d.service_zone IS DISTINCT FROM z.service_zone THEN 'reclassified' END AS change_type
    FROM zone_lookup z FULL JOIN zone_draft d USING (locationid)
)
SELECT *, (SELECT count(*) FROM fct_trips WHERE pickup_location_id = location_id) AS pickup_trips,
       (SELECT count(*) FROM fct_trips WHERE dropoff_location_id = location_id) AS dropoff_trips,
       ifnull((SELECT sum(total_amount) FROM fct_trips WHERE pickup_location_id = location_id), 0) AS pickup_revenue
FROM changes
WHERE location_id IS NOT NULL AND change_type IS NOT NULL
