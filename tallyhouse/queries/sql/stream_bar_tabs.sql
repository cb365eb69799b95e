-- uses: export_rows
SELECT first_name, last_name, min(purchase_time) AS opened_at, max(purchase_time) AS closed_at,
    count(*) AS row_count, sum(price)::DECIMAL(18, 2) AS amount
FROM (
    SELECT *,
        count(*) FILTER (purchase_time > previous + INTERVAL 120 MINUTE)
            OVER (PARTITION BY first_name, last_name ORDER BY purchase_time) AS tab
    FROM (
        SELECT *,
            lag(purchase_time) OVER (PARTITION BY first_name, last_name ORDER BY purchase_time)
                AS previous
        FROM export_rows
        WHERE reason IS NULL
    )
)
GROUP BY first_name, last_name, tab
