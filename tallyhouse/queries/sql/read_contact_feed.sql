SELECT record_id, contact_id, fetched_at, contact IS NOT NULL AS usable,
    contact ->> 'firstName' AS first_name, contact ->> 'familyName' AS last_name,
    contact ->> 'salutation' AS salutation, contact ->> 'street' AS street,
    contact ->> 'zip' AS postcode, contact ->> 'city' AS city,
    contact ->> 'primaryEmail' AS email, contact ->> 'iban' AS iban,
    TRY_CAST(contact ->> 'methodOfPayment' AS INTEGER) AS payment_method,
    list_transform(
        TRY_CAST(contact -> 'contactDetailsGroups' AS VARCHAR[]),
        lambda link: string_split(link, '/')[-1]
    ) AS group_ids
FROM (
    SELECT *,
        if(json_valid(payload), payload, NULL)::JSON AS answer,
        if(coalesce(answer ->> 'firstName', answer ->> 'familyName') IS NULL, NULL, answer)
            AS contact
    FROM (SELECT DISTINCT * FROM contact_feed)
)
