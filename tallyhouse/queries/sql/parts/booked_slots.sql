-- uses: booking_rows
SELECT court, booking_date + start_time::TIME AS starts_at,
    booking_date + if(end_time < start_time, 1, 0) + end_time::TIME AS ends_at,
    first_name, last_name, price
FROM booking_rows
WHERE reason IS NULL AND court IS NOT NULL AND paid_status IN ('Gezahlt', 'Nicht gezahlt')
    AND start_time <> end_time
