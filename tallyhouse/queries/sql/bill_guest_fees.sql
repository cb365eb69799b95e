-- uses: guest_totals, billable, last_sequence
SELECT '2024-' || ((FROM last_sequence) + row_number() OVER (ORDER BY first_name, last_name))
        AS invoice_number,
    DATE '2024-12-06' AS invoice_date, first_name, last_name, contact_id, 'revenue' AS kind,
    receiver, payment_label, amount AS total, row_count AS item_count
FROM guest_totals JOIN billable USING (first_name, last_name)
