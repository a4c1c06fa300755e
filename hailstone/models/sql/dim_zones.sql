SELECT locationid AS location_id, zone_name, borough, service_zone,
       contains(lower(zone_name), 'airport') OR service_zone = 'Airports' AS is_airport
FROM zone_lookup
