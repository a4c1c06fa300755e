-- uses: fct_trips
SELECT count(blended) AS zone_count, nullif(corr(blended, card_share), 'NaN'::DOUBLE) AS blended_correlation,
       count(by_card) AS card_zone_count, nullif(corr(by_card, card_share), 'NaN'::DOUBLE) AS card_only_correlation
FROM (
    SELECT count(*) FILTER (payment_type_id = 1) / count(*) AS card_share, avg(tip_percentage) AS blended,
           avg(tip_percentage) FILTER (payment_type_id = 1) AS by_card
    FROM fct_trips WHERE pickup_location_id IS NOT NULL GROUP BY pickup_location_id
)
