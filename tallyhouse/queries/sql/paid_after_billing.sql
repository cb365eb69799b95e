-- uses: export_rows, ledger_rows
SELECT first_name, last_name, purchased_at, product, quantity, price
FROM export_rows e
SEMI JOIN (FROM ledger_rows WHERE paid_status = 'Nicht gezahlt') l
    ON e.by_value[1:7] = l.by_value[1:7]
WHERE paid_status = 'Gezahlt'
