-- uses: monthly_sales
SELECT strftime(m.start, '%Y-%m') AS month, m.product, m.units, m.amount, m.unpaid_amount,
    rank() OVER (PARTITION BY m.start ORDER BY m.amount DESC)::INTEGER AS place,
    (m.amount - earlier.amount)::DECIMAL(18, 2) AS amount_change
FROM monthly_sales m
LEFT JOIN monthly_sales earlier
    ON earlier.product = m.product AND earlier.start + INTERVAL 1 MONTH = m.start
