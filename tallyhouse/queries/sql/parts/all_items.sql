-- uses: purchase_items, guest_fee_items
SELECT * RENAME (purchase_date AS service_date) FROM purchase_items
UNION ALL BY NAME
SELECT * RENAME (booking_date AS service_date) FROM guest_fee_items
