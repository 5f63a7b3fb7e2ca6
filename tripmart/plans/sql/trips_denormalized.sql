-- uses: plans.published_trips
SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, trip_date, time_block,
    vendor_name, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, rate_code_name, payment_type_name,
    passenger_count, trip_distance, fare_amount, extra, tip_amount, tolls_amount, total_amount
FROM published_trips
