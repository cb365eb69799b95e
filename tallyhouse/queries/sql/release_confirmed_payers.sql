-- uses: route_payers, people, last_sequence
WITH verdicts AS (
    FROM match_reviews WHERE same_person IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY first_name, last_name, contact_id ORDER BY reviewed_at DESC, review_id DESC
    ) = 1
), confirmed AS (
    SELECT first_name, last_name,
        CASE count(*) WHEN 1 THEN 'billed' ELSE 'conflict' END AS found,
        CASE count(*) WHEN 1 THEN min(contact_id) END AS confirmed_id
    FROM verdicts SEMI JOIN (FROM people WHERE contact_group IS NOT NULL) USING (contact_id)
    WHERE same_person
    GROUP BY first_name, last_name
)
SELECT r.first_name, r.last_name, route, amount, coalesce(found, 'unconfirmed') AS outcome,
    p.contact_id,
    CASE WHEN found = 'billed' THEN '2024-' || (
        (FROM last_sequence)
        + row_number() OVER (PARTITION BY found ORDER BY r.first_name, r.last_name)
    ) END AS invoice_number,
    receiver, payment_label
FROM route_payers r
LEFT JOIN confirmed USING (first_name, last_name)
LEFT JOIN people p ON p.contact_id = confirmed_id
WHERE route <> 'billable'
