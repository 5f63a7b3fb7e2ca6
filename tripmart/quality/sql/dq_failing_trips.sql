-- uses: plans.keyed_trips
SELECT *
FROM (
    SELECT
        batch_id,
        unnest([
            CASE WHEN date_key IS NULL THEN 'fact_trips_no_null_date_key' END,
            CASE WHEN vendor_sk IS NULL THEN 'fact_trips_no_null_vendor_sk' END,
            CASE WHEN contains(failed_rules, 'zero_fare') THEN 'fact_trips_no_zero_fares' END,
            CASE WHEN contains(failed_rules, 'impossible_distance') THEN 'fact_trips_no_impossible_distance' END,
            CASE WHEN contains(failed_rules, 'zero_passengers') THEN 'fact_trips_no_zero_passengers' END,
            CASE WHEN contains(failed_rules, 'future_date') THEN 'fact_trips_no_future_dates' END,
            CASE WHEN contains(failed_rules, 'negative_fare') THEN 'fact_trips_no_negative_fares' END
        ]) AS test_name,
        vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, source_file
    FROM keyed_trips
)
WHERE test_name IS NOT NULL
