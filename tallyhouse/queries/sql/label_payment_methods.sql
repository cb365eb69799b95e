-- uses: flatten_contacts
SELECT contact_id, payment_method, payment_label FROM flatten_contacts
