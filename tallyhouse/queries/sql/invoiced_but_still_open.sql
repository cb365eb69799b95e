-- uses: daily_totals, billable, invoiced_drinks, ledger_rows
SELECT first_name, last_name, purchase_date, contact_id, amount AS open_amount,
    coalesce(invoiced, 0) AS invoiced, invoice_id
FROM daily_totals
ANTI JOIN ledger_rows USING (first_name, last_name, purchase_date)
JOIN billable USING (first_name, last_name)
JOIN invoiced_drinks USING (contact_id)
WHERE service_date = purchase_date
