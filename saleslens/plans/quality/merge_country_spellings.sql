-- DuckDB lower-cases letter by letter, so it differs on a dotted capital I and a final sigma.
SELECT country_key,
    if(country_key IS NULL, NULL, first(spelling ORDER BY votes DESC, spelling)) AS country,
    count(spelling) AS spellings, sum(sales) AS sales, sum(orders)::BIGINT AS orders
FROM (
    SELECT country AS spelling, count(*) AS votes, sum(amount) AS sales, count(amount) AS orders,
        nullif(lower(regexp_replace(trim(nfc_normalize(country), ' '), ' +', ' ', 'g')), '')
            AS country_key
    FROM payment_history
    GROUP BY country
)
GROUP BY country_key
