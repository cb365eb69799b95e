SELECT invoice_id, position::INTEGER AS position, invoice_number, invoice_date, contact_id, kind,
    item.title, item.billing_account, (item.quantity * item.unit_price)::DECIMAL(18, 2) AS amount,
    try_strptime(regexp_extract(item.title, '\d\d\.\d\d\.\d{4}'), '%d.%m.%Y')::DATE AS service_date
FROM (
    SELECT *, invoice_items[position] AS item
    FROM (
        SELECT *, unnest(if(len(invoice_items) > 0, range(1, len(invoice_items) + 1), [0]))
            AS position
        FROM issued_invoices
    )
)
