-- uses: typed_rows
SELECT site, purchase_date, count(*) AS row_count,
    sum(if(paid_status = 'Nicht gezahlt', price, 0))::DECIMAL(18, 2) AS unpaid_amount,
    sum(if(paid_status = 'Gezahlt', price, 0))::DECIMAL(18, 2) AS paid_amount
FROM typed_rows
WHERE origin = 'files' AND reason IS NULL
GROUP BY ALL
