-- uses: flatten_issued_invoices
SELECT level, if(level = 'all', 'all', coalesce(billing_account, 'unknown')) AS account, period,
    sum(amount)::DECIMAL(18, 2) AS amount, count(*) AS item_count,
    count(DISTINCT invoice_id) AS invoice_count
FROM (
    SELECT *, unnest(['month', 'year', 'account', 'all']) AS level,
        unnest([strftime(invoice_date, '%Y-%m'), strftime(invoice_date, '%Y'), 'all', 'all'])
            AS period
    FROM flatten_issued_invoices
    WHERE kind = 'revenue' AND invoice_date IS NOT NULL AND amount IS NOT NULL
)
GROUP BY ALL
