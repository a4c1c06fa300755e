-- Since 2007 the clocks have gone forward at 02:00 on the second Sunday of March, and back at 02:00
-- on the first Sunday of November.
-- uses: judged_records
WITH summers AS (
    SELECT min(day) + INTERVAL 3 HOUR AS begins, max(day) + INTERVAL 1 HOUR AS repeats,
           max(day) + INTERVAL 2 HOUR AS ends
    FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) days(day)
    WHERE isodow(day) = 7 AND (strftime(day, '%m-%d') BETWEEN '03-08' AND '03-14'
                               OR strftime(day, '%m-%d') BETWEEN '11-01' AND '11-07')
    GROUP BY year(day)
), trips AS (
    SELECT DISTINCT trip_id, pickup_at, dropoff_at,
           (epoch(date_trunc('second', dropoff_at)) - epoch(date_trunc('second', pickup_at))) / 60
               AS recorded_minutes,
           total_amount, is_valid,
           (begins <= pickup_at AND pickup_at < if(is_valid AND dropoff_at >= ends, repeats, ends))::INTEGER
           - (begins <= dropoff_at AND dropoff_at < if(is_valid, ends, repeats))::INTEGER AS hours_lost
    FROM judged_records JOIN summers ON year(begins) = year(pickup_at)
    WHERE is_valid OR failed = ['order']
)
SELECT trip_id, pickup_at, dropoff_at, recorded_minutes, recorded_minutes + 60 * hours_lost AS elapsed_minutes,
       total_amount, is_valid AS is_in_fact
FROM trips
WHERE hours_lost <> 0 AND elapsed_minutes > 0
