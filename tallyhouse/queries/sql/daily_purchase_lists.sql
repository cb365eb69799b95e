-- uses: charges
SELECT first_name, last_name, purchase_date,
    list(struct_pack(product, quantity, price) ORDER BY product, quantity, price) AS lines,
    sum(quantity)::BIGINT AS units, sum(price)::DECIMAL(18, 2) AS amount
FROM charges
GROUP BY ALL
