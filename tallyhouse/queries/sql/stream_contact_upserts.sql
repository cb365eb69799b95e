-- uses: contact_versions, newest_fetches
SELECT contact_id, c.first_name, c.last_name, contact_group, match_postcode, payment_label,
    record_id, coalesce(versions, 0) AS versions
FROM contact_versions c LEFT JOIN newest_fetches USING (contact_id)
WHERE age = 'new' AND NOT is_company
