-- uses: raw_trips=jobs.noted_csv_rows, plans.judged_trips
SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, batch_id,
    trip.source_file.name AS source_file, total_amount, failed_rules,
    if(failed_rules = '', 'GOOD', 'QUARANTINE') AS destination, trip.source_file.note AS driver_note
FROM judged_trips AS trip
