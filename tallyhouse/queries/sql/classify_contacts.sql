-- uses: people
SELECT contact_id, first_name, last_name, email, iban, contact_group, match_postcode, payment_label,
    receiver
FROM people
