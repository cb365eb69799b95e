-- uses: bill_purchases, purchase_items
SELECT invoice_number, position, first_name, last_name, contact_id, receiver, payment_label, total,
    title, description, unit_price
FROM bill_purchases JOIN purchase_items USING (first_name, last_name)
