WITH f AS (
    SELECT * FROM file_payments
    WHERE payment_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY payment_id ORDER BY landed_at DESC, file_name DESC, line_no DESC
    )
)
SELECT payment_id,
    CASE
        WHEN t.payment_id IS NULL THEN 'file_only'
        WHEN f.payment_id IS NULL THEN 'topic_only'
        WHEN f.amount IS DISTINCT FROM t.amount THEN 'amount_differs'
        WHEN f.country IS DISTINCT FROM t.country THEN 'country_differs'
    END AS status,
    f.amount AS file_amount, t.amount AS topic_amount,
    f.country AS file_country, t.country AS topic_country
FROM f FULL JOIN latest_payment_versions t USING (payment_id)
WHERE status IS NOT NULL
