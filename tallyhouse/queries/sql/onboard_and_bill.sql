-- uses: open_balances, billable, create_guest_contacts, last_sequence
SELECT '2024-' || ((FROM last_sequence) + row_number() OVER (ORDER BY first_name, last_name))
        AS invoice_number,
    first_name, last_name, contact_id IS NULL AS is_new, contact_id, contact_key, receiver,
    payment_label, amount AS total, day_count AS item_count
FROM open_balances JOIN (
    SELECT * FROM billable
    UNION ALL BY NAME
    SELECT first_name, last_name, contact_key, 'account' AS payment_label,
        concat(
            salutation, ' ', first_name, ' ', last_name, chr(13), chr(10),
            street, chr(13), chr(10),
            postcode, ' ', city
        ) AS receiver
    FROM create_guest_contacts
) USING (first_name, last_name)
