-- uses: plans.dim_payment_type
SELECT payment_type_id, payment_type_name FROM dim_payment_type
