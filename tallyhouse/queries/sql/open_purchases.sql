-- uses: open_rows
SELECT first_name, last_name, purchased_at, product, quantity_text, price_text, paid_status, note
FROM open_rows
