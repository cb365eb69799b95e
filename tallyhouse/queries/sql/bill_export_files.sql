-- uses: typed_rows, ledger_rows, billable, last_sequence
SELECT '2024-' || ((FROM last_sequence) + row_number() OVER (ORDER BY first_name, last_name))
        AS invoice_number,
    first_name, last_name, contact_id, sum(price)::DECIMAL(18, 2) AS total,
    count(DISTINCT purchase_date) AS item_count, count(*) AS row_count
FROM typed_rows
ANTI JOIN ledger_rows USING (by_value)
JOIN billable USING (first_name, last_name)
WHERE origin = 'files' AND paid_status = 'Nicht gezahlt' AND reason IS NULL
GROUP BY first_name, last_name, contact_id
