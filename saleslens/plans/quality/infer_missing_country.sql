WITH cities AS (
    SELECT city, country AS inferred_country, count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY city)::BIGINT AS evidence
    FROM payment_history
    WHERE country != ''
    GROUP BY city, country
    QUALIFY 1 = row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, country)
)
SELECT payment_id, amount, city, inferred_country,
    coalesce(votes, 0) AS votes, coalesce(evidence, 0) AS evidence
FROM payment_history LEFT JOIN cities USING (city)
WHERE coalesce(country, '') = ''
