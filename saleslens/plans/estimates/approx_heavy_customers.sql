SELECT customer_id, count(*) AS estimated_records, sum(count(*)) OVER ()::BIGINT AS total_records
FROM payment_history
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY 200 * estimated_records >= total_records
