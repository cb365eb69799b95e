-- The contacts before ('old') and after ('new') the feed, with what billing derives from them.
-- uses: upsert_contacts
SELECT *,
    coalesce(list_contains(group_ids, 'company'), false) AS is_company,
    CASE WHEN len(group_ids) = 1 AND group_ids[1] IN ('member', 'guest')
        THEN group_ids[1] END AS contact_group,
    regexp_replace(trim(postcode, ' '), '\.0$', '') AS match_postcode,
    CASE payment_method WHEN 1 THEN 'debit' WHEN 2 THEN 'account' ELSE 'other' END AS payment_label,
    concat(
        salutation, ' ', first_name, ' ', last_name, chr(13), chr(10),
        street, chr(13), chr(10),
        postcode, ' ', city
    ) AS receiver
FROM (
    SELECT 'old' AS age, * FROM contacts
    UNION ALL BY NAME
    SELECT 'new' AS age, * EXCLUDE (action) FROM upsert_contacts
)
