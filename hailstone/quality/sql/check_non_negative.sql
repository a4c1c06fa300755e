-- uses: judged_records, fct_trips
SELECT relation_name, trip_id, fare_amount, tip_amount, total_amount
FROM (SELECT 'stage_trips' AS relation_name, * FROM judged_records
      UNION ALL BY NAME
      SELECT 'fct_trips' AS relation_name, * FROM fct_trips)
WHERE least(fare_amount, tip_amount, total_amount) < 0
