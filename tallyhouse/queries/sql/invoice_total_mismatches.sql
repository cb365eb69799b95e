-- uses: flatten_issued_invoices
SELECT invoice_id, i.invoice_number, total, max(position)::BIGINT AS item_count,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS items_total,
    (total - items_total)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN item_count = 0 THEN 'no_items'
        WHEN total IS NULL OR count(amount) < item_count THEN 'incomplete'
        WHEN difference <> 0 THEN 'differs'
    END AS finding
FROM issued_invoices i JOIN flatten_issued_invoices USING (invoice_id)
GROUP BY invoice_id, i.invoice_number, total
HAVING finding IS NOT NULL
