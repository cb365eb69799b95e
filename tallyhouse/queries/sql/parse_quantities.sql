-- uses: export_rows
SELECT first_name, last_name, quantity_text, quantity FROM export_rows
