-- uses: typed_bookings
SELECT *, by_value IN (SELECT by_value FROM typed_bookings WHERE origin = 'ledger') AS in_ledger
FROM typed_bookings
WHERE origin = 'export'
