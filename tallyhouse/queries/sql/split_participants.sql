-- uses: booking_rows
SELECT players, payer, non_payer FROM booking_rows
