-- uses: jobs.valid_trips
SELECT label AS time_block, count(*) AS trip_count
FROM valid_trips
JOIN (VALUES
    ('EARLY_MORNING', 'Early M'), ('MORNING', 'Morning'), ('AFTERNOON', 'Afternoon'), ('EVENING', 'Evening'),
    ('NIGHT', 'NIGHT'), ('LATE_NIGHT', 'Late Night')
) AS block_labels (time_block, label) USING (time_block)
GROUP BY label
ORDER BY trip_count DESC, label
