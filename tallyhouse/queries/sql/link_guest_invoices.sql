-- uses: onboard_and_bill, deliver_outbox, roster_rows
SELECT invoice_number, first_name, last_name, total, c.status AS contact_status,
    i.status AS invoice_status, c.remote_id::BIGINT AS contact_id,
    'https://books.example/contact-details/' || c.remote_id AS contact_link,
    CASE WHEN c.status = 'delivered' AND postcode IS NOT NULL THEN 'billable' ELSE 'unmatched' END
        AS next_route
FROM onboard_and_bill
JOIN deliver_outbox c ON c.kind = 'contact' AND c.key = contact_key
JOIN deliver_outbox i ON i.kind = 'invoice' AND i.key = invoice_number
JOIN (SELECT DISTINCT first_name, last_name, postcode FROM roster_rows)
    USING (first_name, last_name)
