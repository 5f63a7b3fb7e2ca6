-- uses: quality.dq_run_suite
SELECT
    *,
    (SELECT max(loaded_at) FROM raw_trips WHERE batch_id = run.batch_id) AS run_timestamp,
    CASE WHEN batch_id > (SELECT min(batch_id) FROM raw_trips)
        THEN (SELECT count(*) FROM silver_trips WHERE batch_id = run.batch_id)
    END AS rows_checked
FROM dq_run_suite AS run
ORDER BY run_timestamp DESC, batch_id DESC, test_name
