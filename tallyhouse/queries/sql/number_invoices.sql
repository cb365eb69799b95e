-- uses: bill_purchases
SELECT first_name, last_name, invoice_number FROM bill_purchases
