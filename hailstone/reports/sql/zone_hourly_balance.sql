-- uses: fct_trips
WITH counts AS (
    SELECT *, (SELECT count(*) FROM fct_trips
               WHERE pickup_location_id = location_id AND hour(pickup_at) = hour_of_day) AS pickups,
              (SELECT count(*) FROM fct_trips
               WHERE dropoff_location_id = location_id AND hour(dropoff_at) = hour_of_day) AS dropoffs
    FROM (SELECT locationid AS location_id, unnest(range(24))::INTEGER AS hour_of_day FROM zone_lookup)
)
SELECT *, dropoffs - pickups AS net_inflow,
       (sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hour_of_day))::BIGINT AS running_net
FROM counts
