-- uses: plans.dim_vendor_scd2
SELECT
    row_number() OVER (ORDER BY is_new, vendor_id NULLS FIRST, version_no) AS vendor_sk,
    vendor_id, version_no, vendor_name, effective_date, end_date, is_current,
    CASE
        WHEN is_new THEN 'INSERTED'
        WHEN is_current = 0 AND end_date + 1 >= DATE '2019-03-01' THEN 'CLOSED'
        ELSE 'KEPT'
    END AS merge_action
FROM (SELECT *, version_no > 1 AND effective_date >= DATE '2019-03-01' AS is_new FROM dim_vendor_scd2)
