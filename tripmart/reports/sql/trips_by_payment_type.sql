-- uses: plans.published_trips
SELECT payment_type_name, count(*) AS cnt
FROM published_trips
WHERE payment_type_sk IS NOT NULL
GROUP BY ALL
ORDER BY cnt DESC, payment_type_name
