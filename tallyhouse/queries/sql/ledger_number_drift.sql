-- uses: export_rows, ledger_rows
SELECT first_name, last_name, count(*) AS row_count, sum(price)::DECIMAL(18, 2) AS amount,
    min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM export_rows
WHERE reason IS NULL AND paid_status = 'Nicht gezahlt'
    AND by_value IN (SELECT by_value FROM ledger_rows)
    AND as_text NOT IN (SELECT as_text FROM ledger_rows)
GROUP BY ALL
