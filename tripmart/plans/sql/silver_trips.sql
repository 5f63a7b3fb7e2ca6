-- uses: plans.trip_copies
SELECT *
FROM trip_copies
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
    ORDER BY loaded_at, passenger_count, trip_distance, rate_code_id, payment_type, fare_amount, extra,
        tip_amount, tolls_amount, total_amount, batch_id, source_file
) = 1
