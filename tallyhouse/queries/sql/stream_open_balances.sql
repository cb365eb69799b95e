-- uses: charges
SELECT first_name, last_name, count(*) AS row_count, sum(price)::DECIMAL(18, 2) AS amount,
    min(purchase_date) FILTER (closing >= 100) AS limit_date,
    (arg_min(closing, purchase_date) FILTER (closing >= 100))::DECIMAL(18, 2) AS limit_balance
FROM (
    SELECT *, sum(price) OVER (PARTITION BY first_name, last_name ORDER BY purchase_date) AS closing
    FROM charges
)
GROUP BY ALL
