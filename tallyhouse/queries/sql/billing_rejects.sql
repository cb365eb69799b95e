-- uses: open_rows, open_balances, route_payers
SELECT 'row' AS level, first_name, last_name, reason, price AS amount, 1::BIGINT AS row_count
FROM open_rows WHERE reason IS NOT NULL
UNION ALL
SELECT 'payer', first_name, last_name, route, amount, row_count
FROM route_payers JOIN open_balances USING (first_name, last_name, amount)
WHERE route <> 'billable'
