-- uses: roster_rows
SELECT * REPLACE (
    coalesce(postcode, '') AS postcode, coalesce(phone, '') AS phone,
    coalesce(mobile, '') AS mobile, coalesce(street, '') AS street, coalesce(city, '') AS city,
    coalesce(iban, '') AS iban, coalesce(bic, '') AS bic, coalesce(mandate, '') AS mandate
)
FROM roster_rows
