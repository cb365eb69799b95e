-- uses: charges
SELECT first_name, last_name, count(*) AS row_count, count(DISTINCT purchase_date) AS day_count,
    sum(quantity)::BIGINT AS units, sum(price)::DECIMAL(18, 2) AS amount,
    min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM charges
GROUP BY ALL
