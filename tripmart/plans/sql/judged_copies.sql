-- uses: plans.trip_copies
SELECT
    *,
    concat_ws(',',
        CASE WHEN fare_amount = 0 AND total_amount > 0 THEN 'zero_fare' END,
        CASE WHEN trip_distance > 200 THEN 'impossible_distance' END,
        CASE WHEN passenger_count = 0 THEN 'zero_passengers' END,
        CASE WHEN trip_date > DATE '2019-12-31' THEN 'future_date' END,
        CASE WHEN fare_amount < 0 THEN 'negative_fare' END
    ) AS failed_rules
FROM trip_copies
