SELECT
    (row_number() OVER (ORDER BY payment_type_id NULLS FIRST))::INTEGER AS payment_type_sk,
    payment_type_id,
    min(trim(payment_type_name, ' ')) AS payment_type_name
FROM payment_types
GROUP BY payment_type_id
