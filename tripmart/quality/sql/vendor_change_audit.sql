-- uses: plans.silver_vendor_changes
SELECT
    change.vendor_id, change.change_date, change.old_name, change.new_name,
    previous.new_name AS previous_name,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM taxi_vendors WHERE vendor_id = change.vendor_id) THEN 'UNKNOWN_VENDOR'
        WHEN change.change_date IS NULL THEN 'NO_DATE'
        WHEN previous.change_date IS NOT NULL AND previous.new_name IS DISTINCT FROM change.old_name THEN 'BROKEN_CHAIN'
        WHEN change.old_name IS NOT DISTINCT FROM change.new_name THEN 'SAME_NAME'
    END AS issue
FROM silver_vendor_changes AS change
LEFT JOIN silver_vendor_changes AS previous
    ON previous.vendor_id = change.vendor_id AND previous.change_date < change.change_date
QUALIFY row_number() OVER (PARTITION BY change.vendor_id, change.change_date ORDER BY previous.change_date DESC) = 1
    AND issue IS NOT NULL
