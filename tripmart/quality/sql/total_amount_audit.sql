SELECT
    batch_id,
    count(gap) AS checked_rows,
    count(*) FILTER (gap > 0) AS overcharged_rows,
    count(*) FILTER (gap < 0) AS undercharged_rows,
    coalesce(sum(gap) FILTER (gap > 0), 0) AS overcharged_amount,
    coalesce(sum(-gap) FILTER (gap < 0), 0) AS undercharged_amount
FROM (
    SELECT
        batch_id,
        total_amount - (
            fare_amount + coalesce(surcharge, extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
            + coalesce(tolls_amount, 0) + coalesce(congestion_surcharge, 0)
        ) AS difference,
        CASE WHEN isfinite(difference) THEN round_even(difference * 100, 0) / 100 END AS gap
    FROM raw_trips
)
GROUP BY batch_id
