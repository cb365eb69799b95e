-- uses: charges
SELECT first_name, last_name,
    list(struct_pack(purchase_date, lines) ORDER BY purchase_date) AS days,
    sum(amount)::DECIMAL(18, 2) AS total
FROM (
    SELECT first_name, last_name, purchase_date, sum(price * copies) AS amount,
        list(struct_pack(product, quantity, price, copies) ORDER BY product, quantity, price)
            AS lines
    FROM (
        SELECT first_name, last_name, purchase_date, product, quantity, price, count(*) AS copies
        FROM charges
        GROUP BY ALL
    )
    GROUP BY ALL
)
GROUP BY ALL
