-- uses: charges, billable
SELECT *, false AS is_new FROM purchase_ledger
UNION ALL
SELECT first_name, last_name, purchased_at, product, quantity_text, price_text, paid_status, note,
    true
FROM charges SEMI JOIN billable USING (first_name, last_name)
