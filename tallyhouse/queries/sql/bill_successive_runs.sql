-- uses: charges, billable, sequences
SELECT year(run_date) || '-' || (
        (
            SELECT coalesce(max(sequence), 0) FROM sequences
            WHERE year(invoice_date) >= year(run_date)
        )
        + row_number() OVER (PARTITION BY year(run_date) ORDER BY run_date, first_name, last_name)
    ) AS invoice_number,
    run_date AS invoice_date, first_name, last_name, contact_id, total, row_count
FROM (
    SELECT CASE
            WHEN purchase_date <= DATE '2024-08-31' THEN DATE '2024-08-31'
            WHEN purchase_date <= DATE '2024-10-31' THEN DATE '2024-10-31'
            ELSE DATE '2025-01-01'
        END AS run_date,
        first_name, last_name, contact_id, sum(price)::DECIMAL(18, 2) AS total,
        count(*) AS row_count
    FROM charges JOIN billable USING (first_name, last_name)
    GROUP BY ALL
)
