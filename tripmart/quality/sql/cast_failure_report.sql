-- uses: plans.csv_cells
SELECT
    batch_id, column_name,
    count(text) AS value_count,
    count(text) FILTER (readable IS NULL) AS failed_count,
    min(text) FILTER (readable IS NULL) AS smallest_failed
FROM csv_cells
GROUP BY ALL
