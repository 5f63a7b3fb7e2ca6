-- uses: plans.published_trips
WITH last_known AS (
    SELECT vendor_id, version_no, if(version_no = 1, listed.vendor_name, version.vendor_name) AS vendor_name
    FROM dim_vendor_scd2 AS version JOIN silver_vendors AS listed USING (vendor_id)
    WHERE version_no = 1 OR effective_date < DATE '2019-03-01'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY vendor_id)
)
SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, trip_date,
    last_known.version_no AS old_version_no, last_known.vendor_name AS old_vendor_name,
    trip.version_no AS new_version_no, trip.vendor_name AS new_vendor_name
FROM published_trips AS trip JOIN last_known USING (vendor_id)
WHERE trip.version_no > last_known.version_no
