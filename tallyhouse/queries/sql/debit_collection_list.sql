-- uses: route_payers, people, roster_rows
SELECT *,
    CASE
        WHEN amount <= 0 THEN 'nothing_due'
        WHEN iban IS NULL THEN 'no_iban'
        WHEN NOT regexp_full_match(iban, '[A-Z]{2}\d\d[A-Z\d]{11,30}') THEN 'bad_iban'
        WHEN list_reduce(
            list_transform(
                string_split(iban[5:] || iban[1:4], ''),
                lambda c: if(c <= '9', ascii(c) - ascii('0'), ascii(c) - ascii('A') + 10)
            ),
            lambda remainder, value: concat(remainder, value)::INTEGER % 97
        ) <> 1 THEN 'bad_iban'
        WHEN mandate IS NULL THEN 'no_mandate'
        ELSE 'ready'
    END AS status
FROM (
    SELECT contact_id, c.first_name, c.last_name, amount,
        nullif(translate(iban, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
            AS iban,
        (
            SELECT min(nullif(mandate, '')) FROM roster_rows r
            WHERE r.first_name = c.first_name AND r.last_name = c.last_name
                AND r.postcode = c.match_postcode
        ) AS mandate
    FROM route_payers JOIN people c USING (contact_id)
    WHERE payment_method = 1
)
