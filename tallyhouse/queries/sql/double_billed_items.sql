-- uses: flatten_issued_invoices
SELECT contact_id, billing_account, title, amount, count(DISTINCT invoice_id) AS invoice_count,
    first(invoice_id ORDER BY invoice_date NULLS LAST, invoice_id) AS first_invoice_id,
    last(invoice_id ORDER BY invoice_date NULLS LAST, invoice_id) AS last_invoice_id,
    (amount * (invoice_count - 1))::DECIMAL(18, 2) AS excess
FROM flatten_issued_invoices
WHERE kind = 'revenue' AND billing_account IN ('drinks', 'guests')
    AND contact_id IS NOT NULL AND title IS NOT NULL AND amount IS NOT NULL
GROUP BY contact_id, billing_account, title, amount
HAVING invoice_count > 1
