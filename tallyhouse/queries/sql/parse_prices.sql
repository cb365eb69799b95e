-- uses: export_rows
SELECT first_name, last_name, price_text, price FROM export_rows
