-- uses: plans.judged_trips
-- All columns but quarantine_timestamp, which is the time of the run.
SELECT *, 'failed_dq_checks' AS quarantine_reason FROM judged_trips WHERE failed_rules <> ''
