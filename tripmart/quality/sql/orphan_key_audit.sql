-- uses: jobs.valid_trips
SELECT column_name, id_value, count(*) AS trip_count, min(trip_date) AS first_date, max(trip_date) AS last_date
FROM (
    SELECT 'vendor_id' AS column_name, vendor_id AS id_value, trip_date
    FROM valid_trips ANTI JOIN taxi_vendors USING (vendor_id)
    UNION ALL
    SELECT 'pickup_location_id', pickup_location_id, trip_date
    FROM valid_trips ANTI JOIN taxi_zones ON location_id = pickup_location_id
    UNION ALL
    SELECT 'dropoff_location_id', dropoff_location_id, trip_date
    FROM valid_trips ANTI JOIN taxi_zones ON location_id = dropoff_location_id
    UNION ALL
    SELECT 'rate_code_id', rate_code_id, trip_date FROM valid_trips ANTI JOIN rate_codes USING (rate_code_id)
    UNION ALL
    SELECT 'payment_type', payment_type, trip_date
    FROM valid_trips ANTI JOIN payment_types ON payment_type_id = payment_type
)
GROUP BY ALL
