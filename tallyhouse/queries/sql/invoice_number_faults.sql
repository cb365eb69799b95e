-- uses: sequences
SELECT invoice_id, invoice_number, invoice_date,
    CASE
        WHEN invoice_number IS NULL THEN 'missing'
        WHEN series IS NULL THEN 'malformed'
        WHEN uses > 1 THEN 'duplicate'
        WHEN invoice_date IS NULL THEN 'undated'
        WHEN series <> year(invoice_date) THEN 'wrong_year'
    END AS fault,
    uses
FROM (SELECT *, count(invoice_number) OVER (PARTITION BY invoice_number) AS uses FROM sequences)
WHERE fault IS NOT NULL
