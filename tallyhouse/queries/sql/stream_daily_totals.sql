-- uses: charges
SELECT first_name, last_name, purchase_date, count(*) AS row_count, sum(quantity)::BIGINT AS units,
    sum(price)::DECIMAL(18, 2) AS amount,
    string_agg(DISTINCT product, ', ' ORDER BY product) AS products
FROM charges
GROUP BY ALL
