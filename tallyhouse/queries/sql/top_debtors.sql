-- uses: all_items, directory
SELECT row_number() OVER (ORDER BY sum(unit_price) DESC, first_name, last_name)::INTEGER AS place,
    first_name, last_name, coalesce(found, 'unmatched') AS route,
    sum(if(billing_account = 'drinks', unit_price, 0))::DECIMAL(18, 2) AS drinks,
    sum(if(billing_account = 'guests', unit_price, 0))::DECIMAL(18, 2) AS fees,
    sum(unit_price)::DECIMAL(18, 2) AS amount
FROM all_items LEFT JOIN directory USING (first_name, last_name)
GROUP BY first_name, last_name, found
HAVING amount > 0
QUALIFY place <= 100
