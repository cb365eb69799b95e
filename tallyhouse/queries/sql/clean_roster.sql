-- uses: roster_rows
SELECT first_name, last_name, if(gender = 'Männlich', 'Herr', 'Frau') AS salutation,
    coalesce(postcode, '') AS postcode,
    coalesce(translate(phone, ' /', ''), '') AS phone,
    coalesce(translate(mobile, ' /', ''), '') AS mobile,
    email, coalesce(street, '') AS street, coalesce(city, '') AS city, coalesce(iban, '') AS iban,
    coalesce(bic, '') AS bic, coalesce(mandate, '') AS mandate, 2 AS payment_method,
    CASE payment_type WHEN 'Lastschrift' THEN 1 WHEN 'Rechnung' THEN 2 ELSE 4 END AS mapped_method
FROM roster_rows
