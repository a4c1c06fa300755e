-- uses: daily_zone_performance over republished
-- uses: judged_records over arriving_and_leaving
SELECT *, pickup_date IN (SELECT pickup_at::DATE FROM judged_records_over_arriving_and_leaving WHERE is_valid)
              AS is_refreshed
FROM daily_zone_performance_over_republished
