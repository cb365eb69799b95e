-- uses: export_rows, ledger_rows, billable
SELECT month, outcome, count(*) AS row_count, coalesce(sum(price), 0)::DECIMAL(18, 2) AS amount,
    count(*) FILTER (price IS NULL) AS unpriced_rows
FROM (
    SELECT coalesce(strftime(purchase_date, '%Y-%m'), 'unknown') AS month, price,
        CASE
            WHEN paid_status IS DISTINCT FROM 'Nicht gezahlt' THEN 'not_due'
            WHEN by_value IN (SELECT by_value FROM ledger_rows) THEN 'already_billed'
            WHEN reason IS NOT NULL THEN 'invalid'
            WHEN contact_id IS NULL THEN 'held'
            ELSE 'billable'
        END AS outcome
    FROM export_rows LEFT JOIN billable USING (first_name, last_name)
)
GROUP BY ALL
