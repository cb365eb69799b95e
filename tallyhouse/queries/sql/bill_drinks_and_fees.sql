-- uses: all_items, billable, last_sequence
SELECT '2024-' || ((FROM last_sequence) + row_number() OVER (ORDER BY first_name, last_name))
        AS invoice_number,
    first_name, last_name, contact_id,
    sum(if(billing_account = 'drinks', unit_price, 0))::DECIMAL(18, 2) AS drinks_total,
    sum(if(billing_account = 'guests', unit_price, 0))::DECIMAL(18, 2) AS fees_total,
    sum(unit_price)::DECIMAL(18, 2) AS total, count(*) AS item_count
FROM all_items JOIN billable USING (first_name, last_name)
GROUP BY first_name, last_name, contact_id
