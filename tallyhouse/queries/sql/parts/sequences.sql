SELECT *,
    TRY_CAST(regexp_extract(invoice_number, '^(\d{4})-\d', 1) AS INTEGER) AS series,
    CAST(TRY_CAST(regexp_extract(invoice_number, '^\d{4}-0*(\d+)', 1) AS DECIMAL(18, 0)) AS BIGINT)
        AS sequence
FROM issued_invoices
