-- uses: bill_drinks_and_fees, all_items
SELECT invoice_number,
    row_number() OVER (PARTITION BY invoice_number ORDER BY billing_account, position)::INTEGER
        AS position,
    service_date, title, quantity, unit_price, description, tax_rate, tax_name, billing_account
FROM bill_drinks_and_fees JOIN all_items USING (first_name, last_name)
