-- uses: fct_trips
WITH totals AS (
    SELECT pickup_location_id, pickup_zone_name AS zone_name, pickup_borough AS borough, count(*) AS trip_count,
           sum(total_amount) AS total_revenue, count(*) / (SELECT count(*) FROM fct_trips) AS trip_share
    FROM fct_trips WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM (
    SELECT 'trips' AS ranked_by,
           (row_number() OVER (ORDER BY trip_count DESC, pickup_location_id))::INTEGER AS zone_rank, *
    FROM totals
    UNION ALL
    SELECT 'revenue', (row_number() OVER (ORDER BY total_revenue DESC, pickup_location_id))::INTEGER, * FROM totals
)
WHERE zone_rank <= 10
