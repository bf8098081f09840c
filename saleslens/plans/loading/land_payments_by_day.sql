SELECT timezone('UTC', payment_date)::DATE AS payment_day, count(*) AS messages,
    count(amount) AS orders, sum(amount) AS sales
FROM topic_payments
GROUP BY ALL
