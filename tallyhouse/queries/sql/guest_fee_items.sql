-- uses: fees
SELECT first_name, last_name,
    row_number() OVER (
        PARTITION BY first_name, last_name ORDER BY booking_date, title, price
    )::INTEGER AS position,
    booking_date, title, 1 AS quantity, price AS unit_price,
    'Informationen Gästenutzung' AS description, 0::DECIMAL(18, 2) AS tax_rate, ' ' AS tax_name,
    'guests' AS billing_account
FROM (SELECT *, concat('Gastspielerposten am ', label, ', Dauer: ', duration) AS title FROM fees)
