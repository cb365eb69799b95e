-- uses: charges
SELECT purchase_date, first_name, last_name, product, quantity, price,
    row_number() OVER (ORDER BY purchase_date, first_name, last_name, product, quantity, price)
        AS position
FROM charges
