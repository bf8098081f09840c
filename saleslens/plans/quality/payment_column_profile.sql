SELECT
    unnest(['payment_id', 'customer_id', 'amount', 'payment_date', 'city', 'district', 'country'])
        AS column_name,
    unnest([true, true, true, true, false, false, true]) AS required,
    count(*) AS records,
    count(*) - unnest([
        count(payment_id), count(customer_id), count(amount), count(payment_date),
        count(city), count(district), count(country)
    ]) AS null_values,
    unnest([
        count(DISTINCT payment_id), count(DISTINCT customer_id), count(DISTINCT amount),
        count(DISTINCT payment_date), count(DISTINCT city), count(DISTINCT district),
        count(DISTINCT country)
    ]) AS distinct_values,
    unnest([
        NULL, NULL, NULL, NULL,
        count(*) FILTER (city = ''), count(*) FILTER (district = ''), count(*) FILTER (country = '')
    ]) AS empty_values,
    unnest([
        NULL, NULL, NULL, NULL, max(length(city)), max(length(district)), max(length(country))
    ]) AS max_length
FROM payment_history
