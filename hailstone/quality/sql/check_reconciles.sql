-- uses: fct_trips, daily_zone_performance, daily_weather_trip_summary, hourly_demand_patterns
WITH marts(mart_name, trips, mart_revenue) AS (
    SELECT 'daily_zone_performance', sum(trip_count), ifnull(sum(total_revenue), 0) FROM daily_zone_performance
    UNION ALL
    SELECT 'daily_weather_trip_summary', sum(trip_count), ifnull(sum(total_revenue), 0)
    FROM daily_weather_trip_summary
    UNION ALL
    SELECT 'hourly_demand_patterns', sum(trip_count), NULL FROM hourly_demand_patterns
), compared AS (
    SELECT *, ifnull(trips, 0)::BIGINT AS mart_trips, (SELECT count(*) FROM fct_trips) AS fact_trips,
           (SELECT ifnull(sum(total_amount), 0) FROM fct_trips) AS fact_revenue
    FROM marts
)
SELECT mart_name, fact_trips, mart_trips, fact_trips - mart_trips AS missing_trips, fact_revenue, mart_revenue,
       fact_trips = mart_trips AND ifnull(mart_revenue = fact_revenue, true) AS reconciles
FROM compared
