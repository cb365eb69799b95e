-- uses: export_rows
SELECT first_name, last_name, product, paid_status, purchase_time, purchase_date, quantity, price,
    reason
FROM export_rows
