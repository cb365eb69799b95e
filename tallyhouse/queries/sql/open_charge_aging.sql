-- uses: charges, route_payers
SELECT first_name, last_name, route,
    sum(if(age <= 30, price, 0))::DECIMAL(18, 2) AS days_0_30,
    sum(if(age BETWEEN 31 AND 90, price, 0))::DECIMAL(18, 2) AS days_31_90,
    sum(if(age BETWEEN 91 AND 365, price, 0))::DECIMAL(18, 2) AS days_91_365,
    sum(if(age > 365, price, 0))::DECIMAL(18, 2) AS days_over_365,
    max(age)::INTEGER AS oldest_days
FROM (SELECT *, DATE '2024-12-06' - purchase_date AS age FROM charges)
JOIN route_payers USING (first_name, last_name)
GROUP BY ALL
