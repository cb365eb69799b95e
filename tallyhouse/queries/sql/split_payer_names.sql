-- uses: booking_rows
SELECT DISTINCT payer, first_name, last_name FROM booking_rows
