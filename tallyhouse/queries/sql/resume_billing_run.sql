-- uses: bill_purchases
SELECT invoice_number, first_name, last_name, total, row_count AS ledger_rows,
    total AS ledger_amount
FROM bill_purchases
