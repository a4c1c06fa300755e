-- uses: hourly_demand_patterns
SELECT iso_day_of_week, day_name,
       ifnull(trips[0], 0) AS h00, ifnull(trips[1], 0) AS h01, ifnull(trips[2], 0) AS h02,
       ifnull(trips[3], 0) AS h03, ifnull(trips[4], 0) AS h04, ifnull(trips[5], 0) AS h05,
       ifnull(trips[6], 0) AS h06, ifnull(trips[7], 0) AS h07, ifnull(trips[8], 0) AS h08,
       ifnull(trips[9], 0) AS h09, ifnull(trips[10], 0) AS h10, ifnull(trips[11], 0) AS h11,
       ifnull(trips[12], 0) AS h12, ifnull(trips[13], 0) AS h13, ifnull(trips[14], 0) AS h14,
       ifnull(trips[15], 0) AS h15, ifnull(trips[16], 0) AS h16, ifnull(trips[17], 0) AS h17,
       ifnull(trips[18], 0) AS h18, ifnull(trips[19], 0) AS h19, ifnull(trips[20], 0) AS h20,
       ifnull(trips[21], 0) AS h21, ifnull(trips[22], 0) AS h22, ifnull(trips[23], 0) AS h23,
       day_total
FROM (SELECT iso_day_of_week, day_name, map(list(pickup_hour), list(trip_count)) AS trips,
             sum(trip_count)::BIGINT AS day_total
      FROM hourly_demand_patterns GROUP BY ALL)
