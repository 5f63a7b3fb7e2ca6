-- uses: jobs.quarantine_trips
-- All columns but quarantine_timestamp, which is the time of the run.
SELECT
    batch_id, quarantine_reason,
    count(*) AS bad_rows,
    count(*) FILTER (contains(failed_rules, 'zero_fare')) AS zero_fare_rows,
    count(*) FILTER (contains(failed_rules, 'impossible_distance')) AS impossible_distance_rows,
    count(*) FILTER (contains(failed_rules, 'zero_passengers')) AS zero_passengers_rows,
    count(*) FILTER (contains(failed_rules, 'future_date')) AS future_date_rows,
    count(*) FILTER (contains(failed_rules, 'negative_fare')) AS negative_fare_rows
FROM quarantine_trips
GROUP BY ALL
