-- uses: bill_purchases, settling_replies, last_sequence
WITH answers AS (
    SELECT * EXCLUDE (kind, turn), turn::INTEGER AS run FROM settling_replies WHERE kind = 'invoice'
), issued AS (
    SELECT *, 1 AS run, NULL AS replaces FROM bill_purchases
    UNION ALL
    SELECT * REPLACE (
        '2024-' || (
            (FROM last_sequence) + (SELECT count(*) FROM bill_purchases)
            + row_number() OVER (ORDER BY first_name, last_name)
        ) AS invoice_number
    ), 2, b.invoice_number
    FROM bill_purchases b
    SEMI JOIN (FROM answers WHERE run = 1 AND answer = 'refused') USING (first_name, last_name)
)
SELECT invoice_number, run, first_name, last_name, contact_id, total, row_count,
    CASE WHEN answer = 'refused' THEN 'voided' ELSE coalesce(answer, 'pending') END AS status,
    remote_id, reason, replaces,
    CASE WHEN answer = 'refused' THEN 0 ELSE row_count END AS ledger_rows
FROM issued LEFT JOIN answers USING (first_name, last_name, run)
