-- uses: contact_versions, roster_rows
SELECT age, c.first_name, c.last_name,
    count(DISTINCT contact_id) FILTER (contact_group IS NOT NULL) AS eligible,
    CASE eligible WHEN 0 THEN 'unknown_group' WHEN 1 THEN 'billable' ELSE 'ambiguous' END AS found,
    CASE WHEN eligible = 1 THEN max(contact_id) FILTER (contact_group IS NOT NULL) END AS contact_id
FROM contact_versions c
JOIN roster_rows r
    ON r.first_name = c.first_name AND r.last_name = c.last_name AND r.postcode = c.match_postcode
WHERE NOT is_company
GROUP BY age, c.first_name, c.last_name
