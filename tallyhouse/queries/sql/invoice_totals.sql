-- uses: open_balances
SELECT first_name, last_name, row_count, amount, day_count AS item_count FROM open_balances
