-- uses: double_billed_items, compact_rows, export_rows, billable, last_sequence
WITH lines AS (
    SELECT contact_id, excess AS twice, 0 AS gone FROM double_billed_items
    UNION ALL
    SELECT contact_id, 0, price
    FROM (FROM compact_rows ANTI JOIN export_rows USING (by_value) WHERE reason IS NULL)
    JOIN billable USING (first_name, last_name)
)
SELECT '2024-' || ((FROM last_sequence) + row_number() OVER (ORDER BY contact_id))
        AS invoice_number,
    contact_id, 'credit' AS kind, sum(twice)::DECIMAL(18, 2) AS double_billed,
    sum(gone)::DECIMAL(18, 2) AS withdrawn, (sum(twice) + sum(gone))::DECIMAL(18, 2) AS total,
    count(*) AS item_count
FROM lines
GROUP BY contact_id
