-- uses: compact_rows, export_rows, open_rows
SELECT first_name, last_name, purchased_at, product, note,
    if(successors IS NULL, 'deleted', 'edited') AS change, coalesce(successors, 0) AS successors,
    price AS billed_price, new_price
FROM compact_rows l
ANTI JOIN export_rows e ON e.by_value[1:7] = l.by_value[1:7]
LEFT JOIN (
    SELECT by_value[1:4] AS sale, count(*) AS successors, max(price) AS new_price
    FROM open_rows
    GROUP BY ALL
) ON sale = l.by_value[1:4]
