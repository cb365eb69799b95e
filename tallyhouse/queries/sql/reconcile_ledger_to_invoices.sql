-- uses: compact_rows, billable, invoiced_drinks
SELECT contact_id, service_date,
    CASE
        WHEN invoiced IS NULL THEN 'not_invoiced'
        WHEN ledger_once IS NULL THEN 'not_in_ledger'
        WHEN invoiced < ledger_once AND invoiced < ledger_all THEN 'amount_differs'
        WHEN invoiced > ledger_once AND invoiced > ledger_all THEN 'amount_differs'
    END AS finding,
    ledger_once, ledger_all, invoiced
FROM (
    SELECT contact_id, purchase_date AS service_date, sum(price)::DECIMAL(18, 2) AS ledger_once,
        sum(price * copies)::DECIMAL(18, 2) AS ledger_all
    FROM compact_rows JOIN billable USING (first_name, last_name)
    WHERE reason IS NULL
    GROUP BY ALL
)
FULL JOIN (FROM invoiced_drinks WHERE invoiced IS NOT NULL) USING (contact_id, service_date)
WHERE finding IS NOT NULL
