-- uses: export_rows, ledger_rows
SELECT first_name, last_name, purchased_at, product, quantity_text, price_text, paid_status, note
FROM export_rows e ANTI JOIN ledger_rows l ON e.by_value[1:3] = l.by_value[1:3]
WHERE paid_status = 'Nicht gezahlt'
