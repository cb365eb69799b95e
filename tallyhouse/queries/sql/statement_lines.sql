-- uses: charges
SELECT first_name, last_name, row_number() OVER so_far AS line_no, purchase_date, product, quantity,
    price, (sum(price) OVER so_far)::DECIMAL(18, 2) AS balance
FROM charges
WINDOW so_far AS (
    PARTITION BY first_name, last_name ORDER BY purchase_date, product, quantity, price
    ROWS UNBOUNDED PRECEDING
)
