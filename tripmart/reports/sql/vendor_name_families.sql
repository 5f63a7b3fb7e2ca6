-- uses: plans.dim_vendor_scd2
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT one.vendor_id, other.vendor_id AS linked
    FROM dim_vendor_scd2 AS one JOIN dim_vendor_scd2 AS other USING (vendor_name)
    WHERE vendor_name <> '' AND one.vendor_id <> other.vendor_id
), reach AS (
    SELECT vendor_id, vendor_id AS linked FROM silver_vendors
    UNION
    SELECT reach.vendor_id, links.linked FROM reach JOIN links ON links.vendor_id = reach.linked
)
SELECT vendor_id, vendor_name AS current_name, min(linked) AS family_id, count(*) AS family_size
FROM dim_vendor_scd2 JOIN reach USING (vendor_id)
WHERE is_current = 1
GROUP BY ALL
