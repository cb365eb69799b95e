-- uses: export_rows
SELECT first_name, last_name, purchase_time, product, quantity, price, list_price,
    (price - quantity * list_price)::DECIMAL(18, 2) AS difference,
    CASE WHEN difference > 0 THEN 'above' WHEN difference < 0 THEN 'below' ELSE 'unlisted' END
        AS finding
FROM (
    SELECT *, (
        SELECT unit_price FROM price_list p
        WHERE p.product = e.product AND valid_from <= purchase_date
        ORDER BY valid_from DESC, unit_price DESC
        LIMIT 1
    ) AS list_price
    FROM export_rows e
    WHERE reason IS NULL
)
WHERE difference IS DISTINCT FROM 0
