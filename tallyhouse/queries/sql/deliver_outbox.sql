-- uses: onboard_and_bill, settling_replies
WITH answers AS (
    FROM settling_replies WHERE turn = 1
), guests AS (
    SELECT contact_key AS key, coalesce(answer, 'pending') AS status, remote_id, reason
    FROM onboard_and_bill
    LEFT JOIN (FROM answers WHERE kind = 'contact') USING (first_name, last_name)
    WHERE is_new
), invoices AS (
    SELECT invoice_number AS key, item_count, a.remote_id, a.reason,
        CASE WHEN g.status <> 'delivered' THEN 'waiting' ELSE coalesce(answer, 'pending') END
            AS status
    FROM onboard_and_bill b
    LEFT JOIN guests g ON g.key = b.contact_key
    LEFT JOIN answers a
        ON a.kind = 'invoice' AND a.first_name = b.first_name AND a.last_name = b.last_name
        AND coalesce(g.status, 'delivered') = 'delivered'
)
SELECT 'contact' AS kind, key, status, remote_id::VARCHAR AS remote_id, reason FROM guests
UNION ALL
SELECT 'invoice', key, status, remote_id::VARCHAR, reason FROM invoices
UNION ALL
SELECT 'item_page', key || '/' || unnest(generate_series(2, (item_count + 999) // 1000)),
    CASE WHEN status = 'delivered' THEN status ELSE 'waiting' END, NULL, NULL
FROM invoices
