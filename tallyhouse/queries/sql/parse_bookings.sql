-- uses: booking_rows
SELECT booking_date, court, duration, paid_status, start_time, end_time, label, price, first_name,
    last_name, non_payer, reason
FROM booking_rows
