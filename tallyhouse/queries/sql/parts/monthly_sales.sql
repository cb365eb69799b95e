-- uses: export_rows
SELECT date_trunc('month', purchase_date) AS start, product, sum(quantity)::BIGINT AS units,
    sum(price)::DECIMAL(18, 2) AS amount,
    sum(if(paid_status = 'Nicht gezahlt', price, 0))::DECIMAL(18, 2) AS unpaid_amount
FROM export_rows
WHERE reason IS NULL AND paid_status IN ('Gezahlt', 'Nicht gezahlt')
GROUP BY ALL
