-- uses: newest_fetches
SELECT contacts.*, 'unchanged' AS action FROM contacts ANTI JOIN newest_fetches USING (contact_id)
UNION ALL
SELECT fetched.*,
    CASE
        WHEN contacts.contact_id IS NULL THEN 'inserted'
        WHEN fetched IS DISTINCT FROM contacts THEN 'updated'
        ELSE 'unchanged'
    END
FROM (SELECT * EXCLUDE (record_id, fetched_at, usable, versions) FROM newest_fetches) fetched
LEFT JOIN contacts ON contacts.contact_id = fetched.contact_id
