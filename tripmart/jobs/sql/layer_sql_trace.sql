-- uses: plans.keyed_trips, plans.judged_copies
SELECT
    trip.vendor_id, trip.pickup_datetime, trip.dropoff_datetime, trip.pickup_location_id, trip.dropoff_location_id,
    trip.batch_id, trip.source_file, trip.failed_rules, vendor.vendor_code, trip.vendor_name,
    count(*) AS copy_count,
    count(*) FILTER (copy.failed_rules = '') AS sound_copies,
    first(copy.source_file ORDER BY copy.loaded_at, copy.source_file) FILTER (copy.failed_rules = '')
        AS sound_source_file
FROM keyed_trips AS trip
JOIN judged_copies AS copy
    ON copy.vendor_id IS NOT DISTINCT FROM trip.vendor_id
    AND copy.pickup_datetime IS NOT DISTINCT FROM trip.pickup_datetime
    AND copy.dropoff_datetime IS NOT DISTINCT FROM trip.dropoff_datetime
    AND copy.pickup_location_id IS NOT DISTINCT FROM trip.pickup_location_id
    AND copy.dropoff_location_id IS NOT DISTINCT FROM trip.dropoff_location_id
LEFT JOIN silver_vendors AS vendor ON vendor.vendor_id = trip.vendor_id
WHERE trip.failed_rules <> ''
GROUP BY ALL
