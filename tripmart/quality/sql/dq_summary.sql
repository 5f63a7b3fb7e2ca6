-- uses: quality.dq_run_suite
SELECT
    batch_id,
    count(*)::INTEGER AS checks_run,
    (count(*) FILTER (status = 'PASS'))::INTEGER AS checks_passed,
    (count(*) FILTER (status = 'FAIL'))::INTEGER AS checks_failed,
    coalesce(string_agg(test_name, ',' ORDER BY test_name) FILTER (status = 'FAIL'), '') AS failed_checks
FROM dq_run_suite
GROUP BY batch_id
