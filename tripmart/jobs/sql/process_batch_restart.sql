-- uses: raw_trips=plans.csv_rows, jobs.valid_trips
SELECT
    batch_id,
    (SELECT count(*) FROM raw_trips WHERE batch_id = batches.batch_id) AS bronze_rows,
    (SELECT count(*) FROM silver_trips WHERE batch_id = batches.batch_id) AS silver_rows,
    (SELECT count(*) FROM judged_trips WHERE batch_id = batches.batch_id AND failed_rules <> '') AS quarantined_rows,
    (SELECT count(*) FROM valid_trips WHERE batch_id = batches.batch_id) AS good_rows,
    (SELECT sum(total_amount) FROM valid_trips WHERE batch_id = batches.batch_id) AS good_revenue,
    (SELECT count(*) FROM valid_trips) AS served_rows
FROM (SELECT DISTINCT batch_id FROM trip_file_lines) AS batches
