-- uses: plans.csv_cells
-- All columns but loaded_at, which is the time of the run.
SELECT
    max(text) FILTER (column_name = 'vendor_id') AS vendor_id,
    max(text) FILTER (column_name = 'pickup_datetime') AS pickup_datetime,
    max(text) FILTER (column_name = 'dropoff_datetime') AS dropoff_datetime,
    max(text) FILTER (column_name = 'passenger_count') AS passenger_count,
    max(text) FILTER (column_name = 'trip_distance') AS trip_distance,
    max(text) FILTER (column_name = 'pickup_location_id') AS pickup_location_id,
    max(text) FILTER (column_name = 'dropoff_location_id') AS dropoff_location_id,
    max(text) FILTER (column_name = 'rate_code_id') AS rate_code_id,
    max(text) FILTER (column_name = 'payment_type') AS payment_type,
    max(text) FILTER (column_name = 'fare_amount') AS fare_amount,
    max(text) FILTER (column_name = 'extra') AS extra,
    max(text) FILTER (column_name = 'mta_tax') AS mta_tax,
    max(text) FILTER (column_name = 'tip_amount') AS tip_amount,
    max(text) FILTER (column_name = 'tolls_amount') AS tolls_amount,
    max(text) FILTER (column_name = 'total_amount') AS total_amount,
    max(text) FILTER (column_name = 'congestion_surcharge') AS congestion_surcharge,
    max(text) FILTER (column_name = 'pu_location_id') AS pu_location_id,
    max(text) FILTER (column_name = 'do_location_id') AS do_location_id,
    max(text) FILTER (column_name = 'surcharge') AS surcharge,
    batch_id,
    source_file
FROM csv_cells
GROUP BY batch_id, source_file, line_no
