-- uses: export_rows, compact_rows
SELECT min(first_name) AS first_name, min(last_name) AS last_name, purchase_time,
    min(product) AS product, price, count(*) AS export_copies, copies AS ledger_copies,
    (price * (count(*) - copies))::DECIMAL(18, 2) AS masked_amount
FROM export_rows JOIN (SELECT by_value, copies FROM compact_rows) USING (by_value)
WHERE reason IS NULL
GROUP BY by_value, purchase_time, price, copies
HAVING count(*) > copies
