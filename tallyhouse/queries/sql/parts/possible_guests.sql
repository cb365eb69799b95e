-- The guest contact of every name that has one distinct roster row and no matching contact.
-- uses: clean_roster, directory
SELECT DISTINCT first_name, last_name,
    sha256(
        encode(first_name) || '\xFF'::BLOB || encode(last_name) || '\xFF'::BLOB
        || encode(postcode) || '\xFF'::BLOB
    ) AS contact_key,
    false AS is_company, email AS primary_email, email AS private_email, salutation, street, city,
    postcode, mobile, phone, payment_method, iban, bic, mandate, 1 AS preferred_email_field,
    0 AS preferred_communication, ['guest'] AS group_ids
FROM clean_roster
ANTI JOIN directory USING (first_name, last_name)
SEMI JOIN (
    SELECT first_name, last_name FROM (SELECT DISTINCT * FROM roster) GROUP BY ALL
    HAVING count(*) = 1
) USING (first_name, last_name)
