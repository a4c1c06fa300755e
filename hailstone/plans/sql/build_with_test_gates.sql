-- uses: build_warehouse, run_data_tests
WITH RECURSIVE needs(relation_name, inputs) AS (
    VALUES ('stage_zones', ['zone_lookup']),
           ('dim_zones', ['stage_zones']),
           ('validated_trips', ['stage_trips']),
           ('enriched_trips', ['validated_trips', 'stage_zones']),
           ('fct_trips', ['enriched_trips']),
           ('daily_zone_performance', ['fct_trips', 'dim_zones']),
           ('hourly_demand_patterns', ['fct_trips', 'dim_dates']),
           ('daily_weather_trip_summary', ['fct_trips', 'dim_dates', 'stage_weather'])
), blocked(relation_name, is_skipped) AS (
    SELECT relation_name, false FROM run_data_tests WHERE status = 'error'
    UNION
    SELECT needs.relation_name, true FROM blocked JOIN needs ON list_contains(inputs, blocked.relation_name)
), skipped AS (
    SELECT relation_name FROM blocked WHERE is_skipped
)
SELECT relation_name,
       CASE WHEN bool_or(t.status = 'error') THEN 'error' WHEN bool_or(t.status = 'warn') THEN 'warn'
            ELSE 'pass' END AS status,
       row_count, count(failures)::INTEGER AS tests_run, (count(*) FILTER (failures > 0))::INTEGER AS tests_failed
FROM build_warehouse ANTI JOIN skipped USING (relation_name) LEFT JOIN run_data_tests t USING (relation_name)
GROUP BY relation_name, row_count
UNION ALL
SELECT relation_name, 'skipped', NULL, NULL, NULL FROM skipped
