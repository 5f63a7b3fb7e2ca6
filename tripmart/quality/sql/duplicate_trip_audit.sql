-- uses: plans.trip_copies
SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    count(*) AS copy_count,
    count(DISTINCT batch_id) AS batch_count,
    count(DISTINCT row(
        passenger_count, trip_distance, rate_code_id, payment_type, fare_amount, extra, tip_amount, tolls_amount,
        total_amount
    )) AS variant_count,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM trip_copies
GROUP BY ALL
HAVING copy_count >= 2
