SELECT country, count(*) AS records, count(amount) AS orders, sum(amount) AS sales
FROM payment_history
GROUP BY country
