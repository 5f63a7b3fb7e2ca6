SELECT *
FROM (SELECT vendor_id, trim(vendor_name, ' ') AS vendor_name, vendor_code FROM taxi_vendors)
QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY vendor_name, vendor_code) = 1
