-- uses: read_purchase_exports
SELECT file_id, site, previous_file_id,
    len(held) - len(list_intersect(held, held_before)) AS added,
    len(held_before) - len(list_intersect(held, held_before)) AS dropped,
    len(list_intersect(held, held_before)) AS kept,
    len(list_intersect(paid, held_before)) - len(list_intersect(paid, paid_before)) AS newly_paid
FROM (
    SELECT file_id, site,
        list(DISTINCT purchase) AS held,
        coalesce(list(DISTINCT purchase) FILTER (paid_status = 'Gezahlt'), []) AS paid,
        lag(file_id) OVER in_order AS previous_file_id,
        lag(held) OVER in_order AS held_before,
        lag(paid) OVER in_order AS paid_before
    FROM (
        SELECT *, to_json(
            [first_name, last_name, purchased_at, product, quantity_text, price_text, note]
        )::VARCHAR AS purchase
        FROM read_purchase_exports
    ) JOIN export_files USING (file_id, site)
    GROUP BY file_id, site, exported_at
    WINDOW in_order AS (PARTITION BY site ORDER BY exported_at, file_id)
)
WHERE previous_file_id IS NOT NULL
