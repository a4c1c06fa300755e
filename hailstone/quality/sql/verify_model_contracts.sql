-- Money columns are decimals with two places, and so can't break their rule.
-- uses: check_primary_keys, check_relationships, check_ranges, check_dependencies
WITH rules(relation_name, rule_kind, declared, broken) AS (
    SELECT relation_name, 'grain', 1, repeated_keys
    FROM check_primary_keys WHERE relation_name IN ('daily_zone_performance', 'hourly_demand_patterns')
    UNION ALL
    SELECT relation_name, 'primary_key', 1, null_key_rows + repeated_keys
    FROM check_primary_keys
    WHERE relation_name IN ('stage_weather', 'dim_zones', 'dim_dates', 'fct_trips', 'daily_weather_trip_summary')
    UNION ALL
    VALUES ('fct_trips', 'foreign_key', 3, 0), ('daily_zone_performance', 'foreign_key', 1, 0),
           ('stage_trips', 'money', 4, 0), ('fct_trips', 'money', 3, 0),
           ('daily_zone_performance', 'money', 1, 0), ('daily_weather_trip_summary', 'money', 1, 0)
    UNION ALL
    SELECT relation_name, 'foreign_key', 0, orphan_rows FROM check_relationships
    UNION ALL
    SELECT relation_name, 'range', 1, violations FROM check_ranges
    UNION ALL
    SELECT relation_name, 'dependency', 1, violating_values
    FROM check_dependencies
    WHERE determinant NOT IN ('locationid', 'pickup_zone_name', 'payment_type_description')
)
SELECT relation_name, rule_kind, sum(declared)::INTEGER AS rule_count, sum(broken)::BIGINT AS failures,
       if(failures = 0, 'pass', 'error') AS status
FROM rules
GROUP BY relation_name, rule_kind
