-- uses: quality.dq_summary, quality.quarantine_stats
SELECT
    batch_id, checks_passed, checks_failed, failed_checks,
    coalesce(stats.total_rows, 0) AS total_rows,
    coalesce(stats.bad_rows, 0) AS bad_rows,
    coalesce(stats.good_rows, 0) AS good_rows,
    bad_pct,
    CASE WHEN stats.good_rows > 0 THEN 'GO' WHEN stats.bad_rows > 0 THEN 'STOP_ALL_BAD' ELSE 'STOP_EMPTY' END
        AS decision
FROM dq_summary LEFT JOIN quarantine_stats AS stats USING (batch_id)
