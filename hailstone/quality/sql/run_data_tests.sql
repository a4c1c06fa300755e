-- uses: stage_trips, stage_weather, validated_trips, fct_trips, dim_zones, dim_dates, daily_weather_trip_summary
-- uses: check_relationships, check_primary_keys, check_non_negative, check_reconciles, check_duplicate_conflicts
WITH identifiers(relation_name, column_name, found) AS (
    SELECT 'zone_lookup', 'locationid', list(locationid::TEXT) FROM zone_lookup
    UNION ALL SELECT 'stage_zones', 'location_id', list(locationid::TEXT) FROM zone_lookup
    UNION ALL SELECT 'dim_zones', 'location_id', list(location_id::TEXT) FROM dim_zones
    UNION ALL SELECT 'stage_weather', 'observation_date', list(observation_date::TEXT) FROM stage_weather
    UNION ALL SELECT 'validated_trips', 'trip_id', list(trip_id) FROM validated_trips
    UNION ALL SELECT 'fct_trips', 'trip_id', list(trip_id) FROM fct_trips
    UNION ALL SELECT 'dim_dates', 'date_day', list(date_day::TEXT) FROM dim_dates
    UNION ALL SELECT 'daily_weather_trip_summary', 'date_day', list(date_day::TEXT) FROM daily_weather_trip_summary
), counted(relation_name, test_kind, column_name, failures) AS (
    SELECT relation_name, 'not_null', column_name, len(found) - list_count(found) FROM identifiers
    UNION ALL
    SELECT relation_name, 'unique', column_name, len([n FOR n IN map_values(list_histogram(found)) IF n > 1])
    FROM identifiers
    UNION ALL
    SELECT 'stage_trips', 'not_null', name, value
    FROM (SELECT count(*) - count(COLUMNS(*))
          FROM (SELECT pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, total_amount FROM stage_trips))
    UNPIVOT (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_trips', 'not_null', name, value
    FROM (SELECT count(*) - count(COLUMNS(['pickup_location_id', 'dropoff_location_id'])) FROM fct_trips)
    UNPIVOT (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stage_zones', 'not_null', 'borough', count(*) - count(borough) FROM zone_lookup
    UNION ALL
    SELECT 'stage_trips', 'accepted_values', 'payment_type_description', count(DISTINCT payment_type_description)
    FROM stage_trips
    WHERE payment_type_description NOT IN
          ('Flex fare', 'Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip')
    UNION ALL
    SELECT 'daily_weather_trip_summary', 'accepted_values', 'weather_condition', count(DISTINCT weather_condition)
    FROM daily_weather_trip_summary
    WHERE weather_condition NOT IN ('Snow', 'Heavy rain', 'Light rain', 'Dry', 'Unknown')
    UNION ALL
    SELECT 'fct_trips', 'relationships', name,
           (SELECT sum(orphan_rows) FROM check_relationships WHERE relation_name = 'fct_trips' AND column_name = name)
    FROM unnest(['pickup_location_id', 'dropoff_location_id', 'pickup_date']) names(name)
    UNION ALL
    SELECT relation_name, 'unique_combination', '*', repeated_keys
    FROM check_primary_keys WHERE relation_name IN ('daily_zone_performance', 'hourly_demand_patterns')
    UNION ALL
    SELECT 'fct_trips', 'non_negative', '*', count(*) FROM check_non_negative WHERE relation_name = 'fct_trips'
    UNION ALL
    SELECT mart_name, 'reconciles', '*', (missing_trips <> 0)::INTEGER
    FROM check_reconciles WHERE mart_name = 'daily_zone_performance'
    UNION ALL
    SELECT 'stage_trips', 'duplicate_conflicts', '*', count(*) FROM check_duplicate_conflicts
)
SELECT relation_name, test_kind, column_name, ifnull(counted.failures, 0)::BIGINT AS failures,
       if(counted.failures > 0, if(test_kind = 'duplicate_conflicts', 'warn', 'error'), 'pass') AS status
FROM counted
