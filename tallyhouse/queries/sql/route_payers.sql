-- uses: open_balances, directory
SELECT first_name, last_name, coalesce(found, 'unmatched') AS route, contact_id,
    coalesce(eligible, 0) AS eligible_contacts, amount
FROM open_balances LEFT JOIN directory USING (first_name, last_name)
