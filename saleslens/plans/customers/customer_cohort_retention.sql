WITH payments AS (
    SELECT customer_id, amount, date_trunc('month', timezone('UTC', payment_date))::DATE AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM payment_history
    WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM payments GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(amount) AS sales
FROM payments JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
