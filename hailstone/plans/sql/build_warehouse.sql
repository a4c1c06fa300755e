-- uses: stage_trips, stage_weather, validated_trips, enriched_trips, fct_trips, dim_zones, dim_dates
-- uses: daily_zone_performance, daily_weather_trip_summary, hourly_demand_patterns
SELECT relation_name, layer, if(layer IN ('staging', 'intermediate'), 'view', 'table') AS stored_as,
       column_count, row_count, trips_covered::BIGINT AS trips_covered
FROM (
    SELECT 'zone_lookup', 'seeds', 4, count(*), NULL FROM zone_lookup
    UNION ALL SELECT 'stage_trips', 'staging', 24, count(*), NULL FROM stage_trips
    UNION ALL SELECT 'stage_zones', 'staging', 4, count(*), NULL FROM zone_lookup
    UNION ALL SELECT 'stage_weather', 'staging', 7, count(*), NULL FROM stage_weather
    UNION ALL SELECT 'validated_trips', 'intermediate', 25, count(*), NULL FROM validated_trips
    UNION ALL SELECT 'enriched_trips', 'intermediate', 32, count(*), NULL FROM enriched_trips
    UNION ALL SELECT 'fct_trips', 'marts', 30, count(*), NULL FROM fct_trips
    UNION ALL SELECT 'dim_zones', 'marts', 5, count(*), NULL FROM dim_zones
    UNION ALL SELECT 'dim_dates', 'marts', 8, count(*), NULL FROM dim_dates
    UNION ALL SELECT 'daily_zone_performance', 'marts', 10, count(*), ifnull(sum(trip_count), 0)
              FROM daily_zone_performance
    UNION ALL SELECT 'daily_weather_trip_summary', 'marts', 12, count(*), ifnull(sum(trip_count), 0)
              FROM daily_weather_trip_summary
    UNION ALL SELECT 'hourly_demand_patterns', 'marts', 8, count(*), ifnull(sum(trip_count), 0)
              FROM hourly_demand_patterns
) sizes(relation_name, layer, column_count, row_count, trips_covered)
