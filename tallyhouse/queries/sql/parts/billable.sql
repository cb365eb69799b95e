-- uses: directory, people
SELECT d.first_name, d.last_name, contact_id, receiver, payment_label
FROM directory d JOIN people USING (contact_id)
