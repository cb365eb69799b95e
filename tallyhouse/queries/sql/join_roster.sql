-- uses: guest_totals, roster_rows
SELECT h.first_name, h.last_name, row_count, amount, r.first_name IS NOT NULL AS in_roster,
    postcode, email AS roster_email
FROM guest_totals h
LEFT JOIN roster_rows r ON r.first_name = h.first_name AND r.last_name = h.last_name
