-- uses: join_roster, people
SELECT r.*, contact_id, contact_group
FROM join_roster r
LEFT JOIN people c
    ON c.first_name = r.first_name AND c.last_name = r.last_name AND c.match_postcode = r.postcode
