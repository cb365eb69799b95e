-- uses: read_purchase_exports
SELECT site, file_id, first_name, last_name, purchased_at, product, quantity_text, price_text,
    paid_status, note
FROM read_purchase_exports JOIN export_files USING (file_id, site)
QUALIFY rank() OVER (
    PARTITION BY site, first_name, last_name, purchased_at, product, quantity_text, price_text, note
    ORDER BY exported_at DESC, file_id DESC
) = 1
