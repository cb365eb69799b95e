-- uses: route_payers, roster_rows, people
SELECT * FROM (
    SELECT first_name, last_name,
        (
            SELECT count(DISTINCT postcode) FROM roster_rows r
            WHERE r.first_name = p.first_name AND r.last_name = p.last_name
        ) AS roster_postcodes,
        (
            SELECT count(contact_group) FROM people c
            WHERE c.first_name = p.first_name AND c.last_name = p.last_name
        ) AS same_name_contacts,
        route, amount
    FROM route_payers p
)
WHERE roster_postcodes >= 2 OR same_name_contacts >= 2
