-- uses: stream_daily_totals
SELECT first_name, last_name, purchase_date,
    row_number() OVER (PARTITION BY first_name, last_name ORDER BY purchase_date)::INTEGER
        AS position,
    format(
        'Getränkebuchung am {}, Anzahl Getränke: {} aus Listenposten: {}',
        strftime(purchase_date, '%d.%m.%Y'), units, products
    ) AS title,
    1 AS quantity, amount AS unit_price,
    CASE WHEN purchase_date = DATE '2024-12-06'
        THEN 'Abrechnung laut ausliegender Getränkeliste - Buchungstag als Abrechnungstag gesetzt'
        ELSE 'Preise siehe Preisliste'
    END AS description,
    0::DECIMAL(18, 2) AS tax_rate, ' ' AS tax_name, 'drinks' AS billing_account
FROM stream_daily_totals
