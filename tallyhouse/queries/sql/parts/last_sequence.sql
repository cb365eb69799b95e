-- uses: filter_invoice_year
SELECT coalesce(max(sequence), 0) FROM filter_invoice_year
