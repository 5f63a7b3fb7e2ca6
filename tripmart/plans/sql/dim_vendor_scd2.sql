-- uses: plans.silver_vendors, plans.silver_vendor_changes
WITH changes AS (
    SELECT * FROM silver_vendor_changes SEMI JOIN silver_vendors USING (vendor_id) WHERE change_date IS NOT NULL
), first_changes AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY change_date) = 1
), names AS (
    SELECT vendor_id, if(change_date IS NULL, vendor_name, old_name) AS vendor_name, NULL::DATE AS since
    FROM silver_vendors LEFT JOIN first_changes USING (vendor_id)
    UNION ALL
    SELECT vendor_id, new_name, change_date FROM changes
)
SELECT
    row_number() OVER (ORDER BY vendor_id NULLS FIRST, since NULLS FIRST) AS vendor_sk,
    vendor_id,
    (row_number() OVER history)::INTEGER AS version_no,
    vendor_name,
    coalesce(since, DATE '1900-01-01') AS effective_date,
    coalesce(lead(since) OVER history - 1, DATE '9999-12-31') AS end_date,
    (lead(since) OVER history IS NULL)::INTEGER AS is_current
FROM names
WINDOW history AS (PARTITION BY vendor_id ORDER BY since NULLS FIRST)
