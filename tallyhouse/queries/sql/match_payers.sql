-- uses: open_balances, roster_rows, people
SELECT b.first_name, b.last_name, amount, r.first_name IS NOT NULL AS in_roster, r.postcode,
    r.email AS roster_email, contact_id, contact_group
FROM open_balances b
LEFT JOIN roster_rows r ON r.first_name = b.first_name AND r.last_name = b.last_name
LEFT JOIN people c
    ON c.first_name = b.first_name AND c.last_name = b.last_name AND c.match_postcode = r.postcode
