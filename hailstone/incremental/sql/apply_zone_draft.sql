-- Only the version whose names are on the new list is borne by trips.
-- uses: dim_zones, fct_trips
WITH accepted AS (
    FROM zone_draft
    QUALIFY count(*) OVER (PARTITION BY locationid) = 1 AND locationid IS NOT NULL AND borough IS NOT NULL
), new_list AS (
    SELECT locationid AS location_id, zone_name, borough, service_zone,
           contains(lower(zone_name), 'airport') OR service_zone = 'Airports' AS is_airport
    FROM (FROM accepted
          UNION ALL
          FROM zone_lookup SEMI JOIN zone_draft USING (locationid) ANTI JOIN accepted USING (locationid))
), history AS (
    SELECT *, 1 AS version FROM (FROM dim_zones INTERSECT FROM new_list)
    UNION ALL BY NAME
    SELECT *, 1 AS version, DATE '2025-05-01' AS valid_to FROM (FROM dim_zones EXCEPT FROM new_list)
    UNION ALL BY NAME
    SELECT *, if(location_id IN (SELECT locationid FROM zone_lookup), 2, 1) AS version,
           DATE '2025-05-01' AS valid_from
    FROM (FROM new_list EXCEPT FROM dim_zones)
)
SELECT h.location_id, version, h.zone_name, h.borough, h.service_zone, h.is_airport, valid_from, valid_to,
       (SELECT count(*) FROM fct_trips WHERE pickup_location_id = n.location_id) AS pickup_trips,
       (SELECT count(*) FROM fct_trips WHERE dropoff_location_id = n.location_id) AS dropoff_trips,
       (SELECT count(DISTINCT pickup_date) FROM fct_trips WHERE pickup_location_id = n.location_id) AS mart_rows
FROM history h
LEFT JOIN new_list n
  ON n.location_id = h.location_id AND n.borough = h.borough AND n.zone_name IS NOT DISTINCT FROM h.zone_name
