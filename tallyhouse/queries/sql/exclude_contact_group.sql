-- uses: people
SELECT * FROM contacts SEMI JOIN people USING (contact_id)
