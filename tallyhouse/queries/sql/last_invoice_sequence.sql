-- uses: sequences
SELECT year, last_sequence, year || '-' || (last_sequence + 1) AS next_number
FROM (
    SELECT year,
        (SELECT coalesce(max(sequence), 0) FROM sequences WHERE year(invoice_date) >= year)
            AS last_sequence
    FROM (SELECT DISTINCT year(invoice_date)::INTEGER AS year FROM issued_invoices)
    WHERE year IS NOT NULL
)
