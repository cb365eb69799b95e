-- uses: export_rows, ledger_rows, booking_rows
SELECT first_name, last_name, year(day)::INTEGER AS year,
    sum(if(is_drink AND state = 'paid', price, 0))::DECIMAL(18, 2) AS drinks_paid,
    sum(if(is_drink AND state = 'billed', price, 0))::DECIMAL(18, 2) AS drinks_billed,
    sum(if(is_drink AND state = 'open', price, 0))::DECIMAL(18, 2) AS drinks_open,
    sum(if(NOT is_drink AND state = 'paid', price, 0))::DECIMAL(18, 2) AS fees_paid,
    sum(if(NOT is_drink AND state = 'billed', price, 0))::DECIMAL(18, 2) AS fees_billed,
    sum(if(NOT is_drink AND state = 'open', price, 0))::DECIMAL(18, 2) AS fees_open
FROM (
    SELECT *, if(paid_status = 'Gezahlt', 'paid', if(in_ledger, 'billed', 'open')) AS state
    FROM (
        SELECT true AS is_drink, first_name, last_name, purchase_date AS day, price, paid_status,
            reason, by_value IN (SELECT by_value FROM ledger_rows) AS in_ledger
        FROM export_rows
        UNION ALL
        SELECT false, first_name, last_name, booking_date, price, paid_status, reason, in_ledger
        FROM booking_rows
    )
)
WHERE reason IS NULL AND paid_status IN ('Gezahlt', 'Nicht gezahlt')
GROUP BY ALL
