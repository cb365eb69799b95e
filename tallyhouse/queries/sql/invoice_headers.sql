-- uses: bill_purchases
SELECT invoice_number, invoice_date, first_name, last_name, contact_id,
    NULL::VARCHAR AS contact_key, 'contacts/' || contact_id AS contact_link, kind, receiver,
    payment_label, 1::BIGINT AS account_id, total, item_count, row_count
FROM bill_purchases
