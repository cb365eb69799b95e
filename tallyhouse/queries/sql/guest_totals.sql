-- uses: fees
SELECT first_name, last_name, count(*) AS row_count, sum(price)::DECIMAL(18, 2) AS amount,
    min(booking_date) AS first_date, max(booking_date) AS last_date
FROM fees
GROUP BY ALL
