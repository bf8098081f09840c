SELECT row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, country NULLS LAST) AS row_no,
    country,
    if(isnan(sum(amount)), 'NaN', replace(format('{:,.2f}', sum(amount)), 'inf', '∞')) AS sales,
    format('{:,}', count(amount)) AS orders
FROM topic_payments
GROUP BY country
