-- uses: flatten_contacts
SELECT contact_id, receiver FROM flatten_contacts
