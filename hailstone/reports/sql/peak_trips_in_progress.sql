-- uses: fct_trips
WITH pieces AS (
    SELECT *, unnest(range(pickup_date::TIMESTAMP, dropoff_at, INTERVAL 1 DAY)) AS midnight FROM fct_trips
), events AS (
    SELECT pickup_borough, midnight, unnest([greatest(pickup_at, midnight), dropoff_at]) AS instant,
           unnest([1, -1]) AS step
    FROM pieces
), running AS (
    SELECT *, sum(step) OVER (PARTITION BY pickup_borough, midnight ORDER BY instant) AS under_way FROM events
)
SELECT pickup_borough, midnight::DATE AS service_date, count(*) // 2 AS active_trips,
       max(under_way)::BIGINT AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM running
GROUP BY ALL
