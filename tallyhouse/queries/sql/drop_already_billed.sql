-- uses: open_bookings
SELECT booking_date, start_text, end_text, players, duration, price_text, paid_status, court
FROM open_bookings
