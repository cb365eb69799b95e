-- uses: roster_rows, people
SELECT DISTINCT contact_id, field, sides[1] AS roster_value, sides[2] AS contact_value
FROM (
    SELECT contact_id, field,
        list_transform(raw, lambda v: nullif(
            CASE field
                WHEN 'email' THEN translate(trim(v, ' '), capitals, lower(capitals))
                WHEN 'iban' THEN translate(replace(v, ' ', ''), lower(capitals), capitals)
                ELSE trim(v, ' ')
            END, ''
        )) AS sides
    FROM (
        SELECT contact_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
            unnest(['email', 'street', 'city', 'iban']) AS field,
            unnest([[r.email, c.email], [r.street, c.street], [r.city, c.city], [r.iban, c.iban]])
                AS raw
        FROM roster_rows r JOIN people c USING (first_name, last_name)
        WHERE r.postcode = c.match_postcode
    )
)
WHERE sides[1] IS DISTINCT FROM sides[2]
