-- uses: jobs.valid_trips
SELECT label AS fare_category, count(*) AS trip_count
FROM valid_trips
JOIN (VALUES
    ('ZERO_OR_NEGATIVE', 'Zero/Neg'), ('LOW', 'Low'), ('MEDIUM', 'Medium'), ('HIGH', 'High'), ('PREMIUM', 'Premium')
) AS fare_labels (fare_category, label) USING (fare_category)
GROUP BY label
ORDER BY trip_count DESC, label
