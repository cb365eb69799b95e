-- uses: open_rows, ledger_rows
SELECT first_name, last_name, purchased_at, product, quantity_text, price_text, paid_status, note,
    blanked IN (SELECT by_value FROM ledger_rows) AS was_billed
FROM (
    SELECT *, list_transform(by_value, lambda v: if(
        v[2:] IN ('NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NaN', 'nan', 'NULL', 'null', 'None'),
        'null', v
    )) AS blanked
    FROM open_rows
)
WHERE blanked <> by_value
