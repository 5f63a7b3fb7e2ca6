-- uses: plans.published_trips
-- All columns but trip_fact_sk, which is a hash.
SELECT
    date_key, vendor_sk, pickup_zone_sk, dropoff_zone_sk, rate_code_sk, payment_type_sk, time_block_sk,
    trip_date, passenger_count, trip_distance, fare_amount, extra, tip_amount, tolls_amount, total_amount
FROM published_trips
