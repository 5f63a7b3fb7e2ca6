SELECT *
FROM (
    SELECT vendor_id, trim(old_name, ' ') AS old_name, trim(new_name, ' ') AS new_name, change_date, change_reason
    FROM vendor_name_changes
)
QUALIFY row_number() OVER (PARTITION BY vendor_id, change_date ORDER BY old_name, new_name, change_reason) = 1
