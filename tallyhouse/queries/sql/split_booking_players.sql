-- uses: booking_rows
SELECT booking_date, court, players, payer, non_payer, first_name, last_name FROM booking_rows
