-- uses: flatten_issued_invoices
SELECT contact_id, service_date, sum(amount)::DECIMAL(18, 2) AS invoiced,
    min(invoice_id) AS invoice_id
FROM flatten_issued_invoices
WHERE kind = 'revenue' AND billing_account = 'drinks'
    AND contact_id IS NOT NULL AND service_date IS NOT NULL
GROUP BY ALL
