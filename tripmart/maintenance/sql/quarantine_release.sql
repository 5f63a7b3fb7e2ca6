-- uses: jobs.quarantine_trips
SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, batch_id,
    failed_rules AS rules_before,
    concat_ws(',',
        CASE WHEN fare_amount = 0 AND total_amount > 0 THEN 'zero_fare' END,
        CASE WHEN trip_distance > 500 THEN 'impossible_distance' END,
        CASE WHEN passenger_count = 0 THEN 'zero_passengers' END,
        CASE WHEN trip_date > DATE '2020-12-31' THEN 'future_date' END,
        CASE WHEN fare_amount < 0 THEN 'negative_fare' END
    ) AS rules_after,
    if(rules_after = '', 'RELEASED', 'HELD') AS outcome
FROM quarantine_trips
