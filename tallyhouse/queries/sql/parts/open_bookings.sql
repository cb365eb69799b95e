-- uses: booking_rows
SELECT * FROM booking_rows WHERE paid_status = 'Nicht gezahlt' AND NOT in_ledger
