-- uses: read_contact_feed
SELECT *, count(*) OVER (PARTITION BY contact_id) AS versions
FROM read_contact_feed
WHERE usable
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY fetched_at DESC, record_id DESC) = 1
