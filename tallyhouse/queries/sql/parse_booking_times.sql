-- uses: booking_rows
SELECT court, start_text, end_text, start_time, end_time FROM booking_rows
