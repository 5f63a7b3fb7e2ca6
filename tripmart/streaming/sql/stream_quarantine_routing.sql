-- uses: plans.judged_copies
SELECT
    batch_id, loaded_at::DATE AS load_date, failed_rules,
    if(failed_rules = '', 'GOOD', 'QUARANTINE') AS destination,
    count(*) AS row_count
FROM judged_copies
GROUP BY ALL
