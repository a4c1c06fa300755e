-- Rows are turned into JSON objects, so that columns can be looked up by name.
-- uses: stage_trips, dim_zones, dim_dates, fct_trips, hourly_demand_patterns
WITH declared(relation_name, determinant, dependent) AS (
    VALUES ('stage_trips', 'vendor_id', 'vendor_name'),
           ('stage_trips', 'rate_code_id', 'rate_code_description'),
           ('stage_trips', 'payment_type_id', 'payment_type_description'),
           ('stage_trips', 'payment_type_description', 'payment_type_id'),
           ('dim_zones', 'location_id', 'borough'),
           ('dim_zones', 'location_id', 'zone_name'),
           ('dim_dates', 'iso_day_of_week', 'is_weekend'),
           ('fct_trips', 'pickup_location_id', 'pickup_borough'),
           ('fct_trips', 'dropoff_location_id', 'dropoff_borough'),
           ('fct_trips', 'pickup_zone_name', 'pickup_location_id'),
           ('hourly_demand_patterns', 'iso_day_of_week', 'day_name'),
           ('hourly_demand_patterns', 'iso_day_of_week', 'is_weekend'),
           ('zone_draft', 'locationid', 'borough'),
           ('zone_draft', 'locationid', 'zone_name')
), records(relation_name, record) AS (
    SELECT 'stage_trips', to_json(r)
    FROM (SELECT vendor_id, vendor_name, rate_code_id, rate_code_description, payment_type_id,
                 payment_type_description FROM stage_trips) r
    UNION ALL SELECT 'dim_zones', to_json(r) FROM dim_zones r
    UNION ALL SELECT 'dim_dates', to_json(r) FROM dim_dates r
    UNION ALL SELECT 'fct_trips', to_json(r)
    FROM (SELECT pickup_location_id, pickup_borough, pickup_zone_name, dropoff_location_id, dropoff_borough
          FROM fct_trips) r
    UNION ALL SELECT 'hourly_demand_patterns', to_json(r) FROM hourly_demand_patterns r
    UNION ALL SELECT 'zone_draft', to_json(r) FROM zone_draft r
), per_value AS (
    SELECT relation_name, determinant, dependent, record ->> determinant AS value,
           count(DISTINCT [record ->> dependent]) AS variants, count(record) AS n
    FROM declared LEFT JOIN records USING (relation_name)
    GROUP BY ALL
)
SELECT relation_name, determinant, dependent, count(*) FILTER (n > 0) AS determinant_values,
       count(*) FILTER (variants > 1) AS violating_values,
       ifnull(sum(n) FILTER (variants > 1), 0)::BIGINT AS violating_rows
FROM per_value
GROUP BY ALL
