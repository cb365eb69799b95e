-- uses: open_bookings
SELECT * FROM open_bookings WHERE reason IS NULL
