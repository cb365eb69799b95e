-- uses: ledger_rows
SELECT *, count(*) OVER (PARTITION BY by_value) AS copies
FROM ledger_rows
WHERE paid_status = 'Nicht gezahlt'
QUALIFY row_number() OVER (PARTITION BY by_value ORDER BY as_text) = 1
