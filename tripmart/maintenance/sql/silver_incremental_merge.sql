-- uses: plans.trip_copies
WITH ranked AS (
    SELECT
        batch_id, total_amount,
        dense_rank() OVER (
            ORDER BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        ) AS trip,
        row_number() OVER (
            ORDER BY loaded_at, passenger_count, trip_distance, rate_code_id, payment_type, fare_amount, extra,
                tip_amount, tolls_amount, total_amount, batch_id, source_file
        ) AS preference
    FROM trip_copies
), merges AS (
    SELECT batch_id, count(*) AS rows_in FROM trip_copies GROUP BY batch_id
), stored AS (
    SELECT
        merges.batch_id, rows_in, trip,
        min(ranked.batch_id) AS first_batch_id,
        arg_min(ranked.batch_id, preference) AS winning_batch_id,
        arg_min_null(total_amount, preference) AS amount
    FROM merges JOIN ranked ON ranked.batch_id <= merges.batch_id
    GROUP BY ALL
)
SELECT
    batch_id, rows_in,
    count(*) FILTER (first_batch_id = batch_id) AS inserted,
    count(*) FILTER (first_batch_id < batch_id AND winning_batch_id = batch_id) AS replaced,
    rows_in - inserted - replaced AS ignored,
    count(*) AS table_rows,
    sum(amount) AS table_revenue
FROM stored
GROUP BY batch_id, rows_in
