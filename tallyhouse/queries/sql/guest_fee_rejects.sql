-- uses: open_bookings, stream_guest_fees
SELECT 'row' AS level, first_name, last_name, players, reason, price AS amount,
    1::BIGINT AS row_count
FROM open_bookings WHERE reason IS NOT NULL
UNION ALL
SELECT 'payer', first_name, last_name, NULL, route, total, booking_count
FROM stream_guest_fees WHERE route <> 'billable'
