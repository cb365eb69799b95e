-- uses: booking_rows
SELECT court, booking_date, start_text, label FROM booking_rows
