-- uses: plans.silver_trips
SELECT test_name, result_value, CASE result_value WHEN -1 THEN 'ERROR' WHEN 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (VALUES
    ('no_missing_driver', -1),
    ('aborting_check', -1),
    ('no_dropoff_before_pickup', (SELECT count(*) FROM silver_trips WHERE dropoff_datetime < pickup_datetime)),
    ('no_trip_over_a_day', (SELECT count(*) FROM silver_trips WHERE trip_duration_min > 1440)),
    ('no_unlisted_pickup_zone', (
        SELECT count(pickup_location_id) FROM silver_trips ANTI JOIN taxi_zones ON location_id = pickup_location_id
    )),
    ('no_repeated_trip_key', (
        SELECT count(*) FROM (
            SELECT 1 FROM silver_trips
            GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
            HAVING count(*) > 1
        )
    )),
    ('bronze_matches_silver', (SELECT count(*) FROM raw_trips) - (SELECT count(*) FROM silver_trips))
) AS checks (test_name, result_value)
