SELECT filename, vendorid, tpep_pickup_datetime, column_name, raw_amount, 'USD' AS currency
FROM yellow_trips
UNPIVOT (raw_amount FOR column_name IN (fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                                        improvement_surcharge, congestion_surcharge, airport_fee, total_amount))
WHERE NOT isfinite(raw_amount) OR abs(raw_amount - round(raw_amount, 2)) > 0.000001
