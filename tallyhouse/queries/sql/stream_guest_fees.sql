-- uses: guest_totals, directory
SELECT first_name, last_name, coalesce(found, 'unmatched') AS route, row_count AS booking_count,
    amount AS total, first_date, last_date
FROM guest_totals LEFT JOIN directory USING (first_name, last_name)
