-- uses: export_rows
SELECT first_name, last_name, purchased_at, purchase_time, purchase_date FROM export_rows
