-- uses: fct_trips, dim_dates
WITH span AS (
    SELECT generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY) AS days
    FROM fct_trips JOIN dim_dates ON date_day = pickup_date
), series AS (
    SELECT location_id, date_day, count(trip_id) AS trip_count, ifnull(sum(total_amount), 0) AS revenue
    FROM (SELECT locationid AS location_id, unnest((SELECT days FROM span))::DATE AS date_day FROM zone_lookup)
    LEFT JOIN fct_trips ON pickup_location_id = location_id AND pickup_date = date_day
    GROUP BY ALL
)
SELECT location_id, date_day, trip_count,
       CASE WHEN count(*) OVER week = 7 THEN avg(trip_count) OVER week END AS avg_7d,
       trip_count - lag(trip_count, 7) OVER (PARTITION BY location_id ORDER BY date_day) AS week_change,
       sum(revenue) OVER (PARTITION BY location_id, last_day(date_day) ORDER BY date_day) AS month_to_date_revenue,
       CASE WHEN count(*) OVER base = 28 THEN trip_count >= 5 AND 28 * trip_count > 3 * sum(trip_count) OVER base END
           AS is_spike
FROM series
WINDOW week AS (PARTITION BY location_id ORDER BY date_day ROWS 6 PRECEDING),
       base AS (PARTITION BY location_id ORDER BY date_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
