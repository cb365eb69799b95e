-- uses: route_payers, directory_versions
SELECT first_name, last_name, route AS old_route, coalesce(found, 'unmatched') AS new_route,
    p.contact_id AS old_contact_id, d.contact_id AS new_contact_id,
    CASE
        WHEN old_route = 'billable' AND new_route = 'billable' THEN 'redirected'
        WHEN old_route = 'billable' THEN 'blocked'
        WHEN new_route = 'billable' THEN 'released'
        ELSE 'still_held'
    END AS change,
    amount
FROM route_payers p
LEFT JOIN (FROM directory_versions WHERE age = 'new') d USING (first_name, last_name)
WHERE old_route <> new_route OR old_contact_id IS DISTINCT FROM new_contact_id
