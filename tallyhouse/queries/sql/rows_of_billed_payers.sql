-- uses: fees, billable
SELECT booking_date, start_text, end_text, players, duration, price_text, paid_status, court
FROM fees SEMI JOIN billable USING (first_name, last_name)
