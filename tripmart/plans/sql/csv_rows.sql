-- uses: plans.csv_cells
-- The typed data lines. Their load times rise with the batch id.
SELECT
    (max(readable) FILTER (column_name = 'vendor_id'))::BIGINT AS vendor_id,
    (max(readable) FILTER (column_name = 'pickup_datetime'))::TIMESTAMP AS pickup_datetime,
    (max(readable) FILTER (column_name = 'dropoff_datetime'))::TIMESTAMP AS dropoff_datetime,
    (max(readable) FILTER (column_name = 'passenger_count'))::INTEGER AS passenger_count,
    (max(readable) FILTER (column_name = 'trip_distance'))::DOUBLE AS trip_distance,
    (max(readable) FILTER (column_name = 'pickup_location_id'))::BIGINT AS pickup_location_id,
    (max(readable) FILTER (column_name = 'dropoff_location_id'))::BIGINT AS dropoff_location_id,
    (max(readable) FILTER (column_name = 'rate_code_id'))::BIGINT AS rate_code_id,
    (max(readable) FILTER (column_name = 'payment_type'))::BIGINT AS payment_type,
    (max(readable) FILTER (column_name = 'fare_amount'))::DOUBLE AS fare_amount,
    (max(readable) FILTER (column_name = 'extra'))::DOUBLE AS extra,
    (max(readable) FILTER (column_name = 'mta_tax'))::DOUBLE AS mta_tax,
    (max(readable) FILTER (column_name = 'tip_amount'))::DOUBLE AS tip_amount,
    (max(readable) FILTER (column_name = 'tolls_amount'))::DOUBLE AS tolls_amount,
    (max(readable) FILTER (column_name = 'total_amount'))::DOUBLE AS total_amount,
    (max(readable) FILTER (column_name = 'congestion_surcharge'))::DOUBLE AS congestion_surcharge,
    (max(readable) FILTER (column_name = 'pu_location_id'))::BIGINT AS pu_location_id,
    (max(readable) FILTER (column_name = 'do_location_id'))::BIGINT AS do_location_id,
    (max(readable) FILTER (column_name = 'surcharge'))::DOUBLE AS surcharge,
    batch_id,
    dense_rank() OVER (ORDER BY batch_id) AS loaded_at,
    source_file,
    line_no
FROM csv_cells
GROUP BY batch_id, source_file, line_no
