-- uses: sequences
SELECT invoice_id, invoice_number, invoice_date, sequence
FROM sequences
WHERE invoice_date >= DATE '2024-01-01'
