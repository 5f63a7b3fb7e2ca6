-- uses: plans.judged_copies, plans.dim_vendor_scd2, plans.dim_taxi_zone
SELECT
    batch_id, pickup_datetime, dropoff_datetime,
    strftime(trip_date, '%Y%m%d')::INTEGER AS date_key,
    vendor_sk, vendor_name,
    pickup.zone_sk AS pickup_zone_sk,
    dropoff.zone_sk AS dropoff_zone_sk,
    total_amount
FROM judged_copies AS trip
LEFT JOIN dim_vendor_scd2 AS vendor
    ON vendor.vendor_id = trip.vendor_id AND trip_date BETWEEN effective_date AND end_date
LEFT JOIN dim_taxi_zone AS pickup ON pickup.location_id = pickup_location_id
LEFT JOIN dim_taxi_zone AS dropoff ON dropoff.location_id = dropoff_location_id
WHERE failed_rules = ''
