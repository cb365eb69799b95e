-- uses: purchase_items
SELECT first_name, last_name, purchase_date, description FROM purchase_items
