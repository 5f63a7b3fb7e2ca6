-- uses: plans.judged_trips, plans.dim_vendor_scd2, plans.dim_taxi_zone
-- uses: plans.dim_rate_code, plans.dim_payment_type, plans.dim_time_block
-- Silver trips with their broken rules and with the keys and names of every dimension.
SELECT
    trip.*,
    strftime(trip.trip_date, '%Y%m%d')::INTEGER AS date_key,
    vendor.vendor_sk, vendor.version_no, vendor.vendor_name,
    pickup.zone_sk AS pickup_zone_sk, pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
    dropoff.zone_sk AS dropoff_zone_sk, dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone,
    rate.rate_code_sk, rate.rate_code_name,
    payment.payment_type_sk, payment.payment_type_name,
    block.time_block_sk
FROM judged_trips AS trip
LEFT JOIN dim_vendor_scd2 AS vendor
    ON vendor.vendor_id = trip.vendor_id AND trip.trip_date BETWEEN vendor.effective_date AND vendor.end_date
LEFT JOIN dim_taxi_zone AS pickup ON pickup.location_id = trip.pickup_location_id
LEFT JOIN dim_taxi_zone AS dropoff ON dropoff.location_id = trip.dropoff_location_id
LEFT JOIN dim_rate_code AS rate ON rate.rate_code_id = trip.rate_code_id
LEFT JOIN dim_payment_type AS payment ON payment.payment_type_id = trip.payment_type
LEFT JOIN dim_time_block AS block ON block.time_block = trip.time_block
