SELECT ['city', 'district', 'country', 'total'][1 + bit_count(grouping(country, district, city))]
        AS geo_level,
    country, district, city, sum(amount) AS sales, count(amount) AS orders,
    count(DISTINCT customer_id) AS customers
FROM payment_history
GROUP BY ROLLUP (country, district, city)
